"""Round trips and replacement rules of the stored datasets."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlytics.plans import ingest
from barlytics.schema import BAR_COLUMNS, BAR_SCHEMA
from barlytics.sources import storage
from tests.compare import compare

D = dt.date


@pytest.fixture
def odd_bars(spark):
    rows = [
        ("AAA", D(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 100),
        ("AAA", D(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 100),
        ("abc ", D(2024, 1, 3), 0.1 + 0.2, 1e-7, 3.0e-5, 12345.678901234567, 0),
        (" LEAD", D(2024, 1, 4), None, None, None, None, None),
        (None, D(2024, 1, 5), 4.0, 4.0, 4.0, 4.0, 7),
        ("X,Y", None, 5.0, 5.0, 5.0, 5.0, 9),
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_symbol_csv_round_trip(spark, odd_bars):
    folder = tempfile.mkdtemp(prefix="csv-")
    storage.write_symbol_csv(odd_bars, os.path.join(folder, "per_symbol"))
    back = storage.read_bars_csv(spark, os.path.join(folder, "per_symbol"))
    assert compare(back.toPandas(), odd_bars.toPandas(), rel=0.0) is None
    names = sorted(os.listdir(os.path.join(folder, "per_symbol")))
    assert "ticker=abc " in names and "ticker= LEAD" in names
    for name in names:
        if not name.startswith("ticker="):
            continue
        for f in os.listdir(os.path.join(folder, "per_symbol", name)):
            if f.endswith(".csv"):
                with open(os.path.join(folder, "per_symbol", name, f)) as fh:
                    assert fh.readline().strip() == ",".join(BAR_COLUMNS)


def test_combined_csv_skips_empty(spark, odd_bars):
    folder = tempfile.mkdtemp(prefix="csv-")
    assert storage.write_combined_csv(odd_bars.limit(0), os.path.join(folder, "none")) is False
    assert not os.path.exists(os.path.join(folder, "none"))
    assert storage.write_combined_csv(odd_bars, os.path.join(folder, "all")) is True
    assert storage.read_bars_csv(spark, os.path.join(folder, "all")).count() == odd_bars.count()


def test_versioned_write_keeps_previous_on_failure(spark, odd_bars):
    path = os.path.join(tempfile.mkdtemp(prefix="ver-"), "bars")
    storage.write_bars_parquet(odd_bars, path)
    storage.write_bars_parquet(odd_bars, path)
    assert storage.read_bars_parquet(spark, path).count() == odd_bars.count()
    broken = storage.new_version_path(path)
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    assert storage.read_bars_parquet(spark, path).count() == odd_bars.count()


def test_stored_bars_are_clustered(spark, tables_dir):
    back = ingest.write_bars_parquet(spark, tables_dir)
    folder = storage.latest_version(spark, os.path.dirname(back.inputFiles()[0]).rsplit("/v-", 1)[0])
    seen_last = {}
    for f in sorted(os.listdir(folder.replace("file:", ""))):
        if not f.endswith(".parquet"):
            continue
        t = pq.read_table(os.path.join(folder.replace("file:", ""), f), columns=["symbol", "date"]).to_pylist()
        keys = [(r["symbol"] is not None, r["symbol"] or "", r["date"] or D(9999, 1, 1)) for r in t]
        assert keys == sorted(keys)
        for s in {k[1] for k in keys}:
            seen_last.setdefault(s, 0)
            seen_last[s] += 1
    assert back.count() == spark.read.parquet(os.path.join(tables_dir, "stock_data.parquet")).count()


def test_reload_is_idempotent(spark, tables_dir):
    first = ingest.reload_stock_data(spark, tables_dir).toPandas()
    second = ingest.reload_stock_data(spark, tables_dir).toPandas()
    assert compare(first, second) is None


def test_upsert_merge_is_order_free(spark, tables_dir):
    from barlytics.schema import LATEST_BAR_SCHEMA
    from barlytics.sources import vendor
    from barlytics.sources.batches import read_batches
    from barlytics.sources.tables import read_vendor_frames

    frames = read_vendor_frames(spark, tables_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="latest-"), "latest")
    late = frames.where(F.col("fetched_at") >= F.lit("2024-10-01").cast("timestamp"))
    early = frames.where(F.col("fetched_at") < F.lit("2024-10-01").cast("timestamp"))
    for part in (late, early):
        ingest.merge_into_latest(spark, path, vendor.latest_bars_with_time(part))
    merged = ingest.read_latest(spark, path).select(*BAR_COLUMNS, "fetch_id")
    whole = vendor.latest_bars(frames)
    assert compare(merged.toPandas(), whole.toPandas()) is None
    ingest.merge_into_latest(spark, path, vendor.latest_bars_with_time(late))
    rows = read_batches(spark, path, LATEST_BAR_SCHEMA).groupBy("batch").count().collect()
    assert {r.batch for r in rows} == {0, 1}  # the third merge brings nothing new


def test_feature_report_stores_the_five_reports(spark, tables_dir):
    from barlytics.plans import jobs

    summary = {r.report: r.rows for r in ingest.feature_report(spark, tables_dir).collect()}
    folder = jobs.job_folder(spark, "feature_report", tables_dir)
    for name in ["price_summary", "moving_averages", "returns_volatility", "top_volume_spikes", "rsi_14"]:
        stored = storage.read_versioned(spark, f"{folder}/{name}").toPandas()
        direct = getattr(jobs, name)(spark, tables_dir).toPandas()
        assert summary[name] == len(direct)
        assert compare(stored, direct) is None, name


def test_quarantine_jobs_store_their_side_tables(spark, odd_dir):
    from barlytics.operators import quality
    from barlytics.plans import jobs
    from barlytics.sources.tables import read_bars

    flags = jobs.bar_sanity_flags(spark, odd_dir)
    folder = jobs.job_folder(spark, "bar_sanity_flags", odd_dir)
    counts = {r.reason: r["count"] for r in storage.read_versioned(spark, f"{folder}/reason_counts").collect()}
    expected = {r.reason: r["count"] for r in quality.sanity_reason_counts(quality.bar_sanity_flags(read_bars(spark, odd_dir))).collect()}
    assert counts == expected and flags.count() > 0

    bad = ingest.quarantine_bad_lines(spark, odd_dir)
    qfolder = jobs.job_folder(spark, "quarantine_bad_lines", odd_dir)
    stored = storage.read_versioned(spark, f"{qfolder}/quarantine")
    assert stored.count() == bad.count() and "line" in stored.columns
    loaded = storage.read_versioned(spark, f"{qfolder}/loaded")
    bad_files = {(r.drop_id, r.file_name) for r in bad.select("drop_id", "file_name").distinct().collect()}
    assert not bad_files & {(r.drop_id, r.file_name) for r in loaded.select("drop_id", "file_name").distinct().collect()}
