"""Loading real folders of CSV files into the bar table, again and after changes."""

from __future__ import annotations

import pytest

from barlytics.plans.ingest import load_csv_folder
from barlytics.plans.jobs import job_folder
from barlytics.schema import BAR_CSV_HEADER
from barlytics.sources.storage import read_versioned


def put(root, name, *lines, end="\n", header=BAR_CSV_HEADER):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in ([header] if header else []) + list(lines)).encode())


def bar(symbol, day=2, volume="10"):
    return f"{symbol},2024-01-{day:02d},1.5,2,1,,{volume}"


def rows(df):
    return sorted((r.drop_id, r.file_name, r.symbol, r.date.day, r.volume) for r in df.collect())


def test_folders_replace_their_rows(spark, tmp_path):
    root = tmp_path / "landing area+1"
    put(root, "d1/data/A.csv", bar("A"), bar("A"), "", bar("A", 3, "7.0"), end="\r\n", header="﻿" + BAR_CSV_HEADER)
    put(root, "d1/data/all_stocks.csv", bar("A"))
    put(root, "d2/data/all_stocks.csv", bar("B"))
    put(root, "d3/data/C C.csv", bar("C"))
    put(root, "d4/data/README.txt", "no data", header=None)
    put(root, "d5/data/E.csv", bar("E"), "E,bad")
    first = [("d1", "data/A.csv", "A", 2, 10), ("d1", "data/A.csv", "A", 2, 10), ("d1", "data/A.csv", "A", 3, 7), ("d2", "data/all_stocks.csv", "B", 2, 10), ("d3", "data/C C.csv", "C", 2, 10)]
    for _ in range(2):
        assert rows(load_csv_folder(spark, str(root))) == first
    folder = job_folder(spark, "load_csv_folder", str(root))
    assert {tuple(r) for r in read_versioned(spark, f"{folder}/errors").collect()} == {("d4", "no CSV file to load"), ("d5", "a line that does not parse")}
    assert read_versioned(spark, f"{folder}/report_rows").first()[0] == 5

    put(root, "d1/data/A.csv")
    put(root, "d3/data/C C.csv", "C,not,a,bar")
    put(root, "d5/data/E.csv", bar("E"))
    assert rows(load_csv_folder(spark, str(root))) == [*first[3:], ("d5", "data/E.csv", "E", 2, 10)]


def test_missing_landing_area(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_csv_folder(spark, str(tmp_path / "nowhere"))
