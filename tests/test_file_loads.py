"""Loading staged CSV folders from files: file choice, strict parsing, replacement."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from barlytics.schema import BAR_SCHEMA
from barlytics.sources import storage, vendor
from tests.bars import make_bars


def write_text(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


HEADER = "symbol,date,open_price,high_price,low_price,close_price,volume"


def test_parts_win_over_combined_file(spark):
    folder = tempfile.mkdtemp(prefix="drop-")
    write_text(f"{folder}/AAA.csv", [HEADER, "AAA,2024-01-02,1,1,1,1,10"])
    write_text(f"{folder}/BBB.csv", [HEADER, "BBB,2024-01-02,2,2,2,2,20"])
    write_text(f"{folder}/all_stocks.csv", [HEADER, "AAA,2024-01-02,1,1,1,1,10", "BBB,2024-01-02,2,2,2,2,20"])
    write_text(f"{folder}/README.txt", ["notes"])
    chosen = [os.path.basename(p) for p in storage.choose_csv_files(spark, folder)]
    assert chosen == ["AAA.csv", "BBB.csv"]
    assert storage.read_staged_bars(spark, folder).count() == 2


def test_only_combined_file_is_loaded(spark):
    folder = tempfile.mkdtemp(prefix="drop-")
    write_text(f"{folder}/all_stocks.csv", [HEADER, "AAA,2024-01-02,1,1,1,1,10"])
    assert storage.read_staged_bars(spark, folder).count() == 1


def test_spark_written_folders_are_chosen(spark):
    folder = tempfile.mkdtemp(prefix="drop-")
    bars = make_bars(spark, [1.0, 2.0, 3.0])
    storage.write_symbol_csv(bars, f"{folder}/per_symbol")
    storage.write_combined_csv(bars, f"{folder}/all_stocks.csv")
    chosen = storage.choose_csv_files(spark, folder)
    assert chosen and all("all_stocks" not in p for p in chosen)
    assert storage.read_staged_bars(spark, folder).count() == 3


def test_no_csv_files_raise(spark):
    empty = tempfile.mkdtemp(prefix="drop-")
    write_text(f"{empty}/README.txt", ["notes"])
    with pytest.raises(FileNotFoundError):
        storage.choose_csv_files(spark, empty)
    with pytest.raises(FileNotFoundError):
        storage.choose_csv_files(spark, f"{empty}/missing")


def test_reload_replaces_and_keeps_table_on_bad_input(spark):
    folder = tempfile.mkdtemp(prefix="drop-")
    table = f"{tempfile.mkdtemp(prefix='table-')}/stock_data"
    write_text(f"{folder}/AAA.csv", [HEADER, "AAA,2024-01-02,1,1,1,1,10", "AAA,2024-01-03,1,1,1,1,10"])
    storage.ensure_bar_table(spark, table)
    first = storage.reload_bars(spark, storage.read_staged_bars(spark, folder), table).count()
    second = storage.reload_bars(spark, storage.read_staged_bars(spark, folder), table).count()
    assert first == second == 2
    bad = tempfile.mkdtemp(prefix="drop-")
    # A made-up non-numeric price.
    write_text(f"{bad}/AAA.csv", [HEADER, "AAA,2024-01-02,1,1,1,N/A,10"])
    with pytest.raises(Exception):
        storage.reload_bars(spark, storage.read_staged_bars(spark, bad), table)
    assert storage.read_bars_parquet(spark, table).count() == 2


def test_raw_ingest_and_combine(spark, tables_dir):
    raw = vendor.ingest_raw_bars(spark, os.path.join(tables_dir, "vendor_frames.parquet"), ["^QXA"])
    assert raw.count() > 0
    assert raw.where("ticker <> '^QXA' OR date >= DATE '2024-12-31'").count() == 0
    one = spark.createDataFrame([("AAA", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1)], BAR_SCHEMA)
    assert vendor.combine_bars(one, one, one).count() == 3
