"""Jobs run again on changed input, and values at the edge of what a table can hold."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from barlytics.operators import market
from barlytics.plans import ingest
from barlytics.schema import BAR_CSV_HEADER, BAR_SCHEMA, FETCH_SCHEMA, STAGED_LINE_SCHEMA, VENDOR_SCHEMA
from barlytics.sources import storage
from barlytics.streaming.runner import run_until_caught_up

DAY = dt.date(2024, 3, 1)


def bar(symbol, day, close, volume=10):
    return (symbol, day, close, close, close, close, volume)


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def save_downloads(spark, folder, ids):
    at = dt.datetime(2024, 3, 5, 12)
    request = lambda i: {"fetch_id": i, "ticker": "A", "start_date": DAY, "end_date": DAY, "fetched_at": at, "auto_adjust": True, "status": "ok", "layout": "flat", "message": None}
    frame = lambda i: {"fetch_id": i, "ticker": "A", "fetched_at": at, "date": DAY, "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "volume": 1, "dividends": 0.0, "stock_splits": 0.0}
    save(spark, folder, "fetch_requests", [tuple(request(i)[f] for f in FETCH_SCHEMA.names) for i in ids], FETCH_SCHEMA)
    save(spark, folder, "vendor_frames", [tuple(frame(i)[f] for f in VENDOR_SCHEMA.names) for i in ids], VENDOR_SCHEMA)


def test_late_download_of_a_finished_period_is_ingested_once(spark, tmp_path):
    save_downloads(spark, tmp_path, [1])
    assert ingest.resume_fetch_ingest(spark, str(tmp_path)).count() == 1
    save_downloads(spark, tmp_path, [1, 2])
    for _ in range(2):
        assert sorted(r.fetch_id for r in ingest.resume_fetch_ingest(spark, str(tmp_path)).collect()) == [1, 2]


@pytest.mark.parametrize("job", [ingest.reload_stock_data, ingest.load_clean_lines])
def test_folder_without_rows_replaces_its_earlier_rows(spark, tmp_path, job):
    lines = lambda *texts: [("d", "data/A.csv", i, t) for i, t in enumerate([BAR_CSV_HEADER, *texts], 1)] + [("e", "data/B.csv", 1, BAR_CSV_HEADER), ("e", "data/B.csv", 2, "B,2024-03-01,1,1,1,1,5")]
    for texts, expected in (["A,2024-03-01,1,1,1,1,5"], ["A", "B"]), ([], ["B"]), (["A,2024-03-01,1,1,1,1,7"], ["A", "B"]):
        save(spark, tmp_path, "staged_lines", lines(*texts), STAGED_LINE_SCHEMA)
        assert sorted(r.symbol for r in job(spark, str(tmp_path)).collect()) == expected


def test_volume_too_large_for_the_table_is_a_bad_number(spark, tmp_path):
    rows = [("d", "data/A.csv", 1, BAR_CSV_HEADER), ("d", "data/A.csv", 2, f"A,2024-03-01,1,1,1,1,{'9' * 20}")]
    save(spark, tmp_path, "staged_lines", rows, STAGED_LINE_SCHEMA)
    assert [(r.line_no, r.reason) for r in ingest.quarantine_bad_lines(spark, str(tmp_path)).collect()] == [(2, "number")]
    assert ingest.load_clean_lines(spark, str(tmp_path)).count() == 0


def test_combined_csv_of_an_earlier_run_is_emptied(spark, tmp_path):
    bars, path = spark.createDataFrame([bar("A", DAY, 1.0)], BAR_SCHEMA), str(tmp_path / "all")
    assert storage.write_combined_csv(bars, path) and not storage.write_combined_csv(bars.limit(0), path)
    assert storage.read_bars_csv(spark, path).count() == 0


def test_market_dates_come_from_all_rows(spark):
    days = [DAY + dt.timedelta(i) for i in range(3)]
    bars = spark.createDataFrame([bar("A", days[0], 1.0), bar(None, days[1], 1.0), bar("A", days[2], 1.0)], BAR_SCHEMA)
    assert [tuple(r) for r in market.missing_days(bars).collect()] == [("A", days[1])]


def test_stream_errors_are_not_taken_for_a_stop(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))

    def fail(df, batch_id):
        raise ValueError("broken")

    with pytest.raises(Exception, match="broken"):
        run_until_caught_up(stream, str(tmp_path / "checkpoint"), fail, stop_after_batches=2)
