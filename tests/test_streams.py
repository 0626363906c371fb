"""Continuous jobs: files landing in any order, stops and restarts.

The landing tables are the stored tables split into many small files and
shuffled, so batches arrive out of date order; each job is stopped after a
few batches and resumed, and its final result must equal the batch job.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from barlytics.plans import continuous, ingest, jobs
from barlytics.schema import BAR_SCHEMA
from barlytics.sources.batches import read_batches
from barlytics.sources.tables import read_table
from tests.compare import compare


def split_table(spark, tables_dir, name, pieces, seed):
    """Copy table ``name`` into ``pieces`` Parquet files landing in shuffled order."""
    out = tempfile.mkdtemp(prefix="landing-")
    df = read_table(spark, tables_dir, name).withColumn("_piece", (F.rand(seed) * pieces).cast("int"))
    staging = os.path.join(out, "_staging")
    df.write.partitionBy("_piece").parquet(staging)
    target = os.path.join(out, f"{name}.parquet")
    os.makedirs(target)
    order = list(range(pieces))
    random.Random(seed).shuffle(order)
    for n, piece in enumerate(order):
        part = os.path.join(staging, f"_piece={piece}")
        if not os.path.isdir(part):
            continue
        spark.read.parquet(part).coalesce(1).write.parquet(os.path.join(out, "_one", str(n)))
        src = [f for f in os.listdir(os.path.join(out, "_one", str(n))) if f.endswith(".parquet")][0]
        os.link(os.path.join(out, "_one", str(n), src), os.path.join(target, f"part-{n:04d}.parquet"))
        stamp = 1_700_000_000 + n
        os.utime(os.path.join(target, f"part-{n:04d}.parquet"), (stamp, stamp))
    return out


@pytest.fixture(scope="module")
def small_dir():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize(
    "stream_job,batch_job,table",
    [
        (continuous.stream_upsert_bars, ingest.upsert_latest_bars, "vendor_frames"),
        (continuous.stream_download_counts, None, "vendor_frames"),
        (continuous.stream_first_deliveries, None, "vendor_frames"),
        (continuous.stream_volume_spikes, jobs.all_volume_spikes, "stock_data"),
        (continuous.stream_view_counts, None, "view_requests"),
    ],
)
def test_stream_survives_stop_and_reorder(spark, small_dir, stream_job, batch_job, table):
    landed = split_table(spark, small_dir, table, pieces=6, seed=7)
    partial = stream_job(spark, landed, stop_after_batches=2).toPandas()
    final = stream_job(spark, landed).toPandas()
    again = stream_job(spark, landed).toPandas()
    assert compare(final, again) is None
    if batch_job is not None:
        expected = batch_job(spark, small_dir).toPandas()
    else:
        expected = stream_job(spark, small_dir).toPandas()
    assert compare(final, expected) is None, compare(final, expected)
    assert len(partial) <= len(final) or table == "stock_data"


def test_resume_fetch_ingest_after_stop(spark, small_dir):
    first = ingest.resume_fetch_ingest(spark, small_dir, batch_days=7, stop_after_batches=3).count()
    whole = ingest.resume_fetch_ingest(spark, small_dir, batch_days=7).toPandas()
    again = ingest.resume_fetch_ingest(spark, small_dir, batch_days=7).toPandas()
    assert first <= len(whole)
    assert compare(whole, again) is None
    fetches = read_table(spark, small_dir, "fetch_requests").where(F.col("status") == "ok")
    expected = read_table(spark, small_dir, "vendor_frames").join(fetches.select("fetch_id"), "fetch_id").count()
    assert len(whole) == expected


def test_first_deliveries_of_many_files_take_few_batches(spark, tmp_path):
    at, day = dt.datetime(2024, 7, 1), dt.date(2024, 1, 1)
    rows = [(i, f"T{i % 7}", at + dt.timedelta(days=i), day, 1.0, 1.0, 1.0, float(i), i, 0.0, 0.0) for i in range(60)]
    table = spark.createDataFrame(rows, "fetch_id long, ticker string, fetched_at timestamp, date date, open double, high double, low double, close double, volume long, dividends double, stock_splits double")
    table.repartition(20).write.parquet(f"{tmp_path}/vendor_frames.parquet")
    assert {r.fetch_id for r in continuous.stream_first_deliveries(spark, str(tmp_path)).collect()} == set(range(7))
    log = f"{jobs.job_folder(spark, 'stream_first_deliveries', str(tmp_path))}/state/deliveries"
    assert 1 < len([f for f in os.listdir(log.removeprefix("file:")) if f.startswith("batch=")]) <= continuous.BATCHES


def test_spikes_in_many_files_take_few_batches(spark, tmp_path):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 900 if i == 50 else 10) for i in range(60)]
    spark.createDataFrame(rows, BAR_SCHEMA).repartition(20).write.parquet(f"{tmp_path}/stock_data.parquet")
    assert [r.volume for r in continuous.stream_volume_spikes(spark, str(tmp_path)).collect()] == [900]
    log = f"{jobs.job_folder(spark, 'stream_volume_spikes', str(tmp_path))}/state/bars"
    assert 1 < len([f for f in os.listdir(log.removeprefix("file:")) if f.startswith("batch=")]) <= continuous.BATCHES


def test_spikes_are_judged_less_often_than_bars_arrive(spark, tmp_path):
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, 900 if i == 50 else 10) for i in range(60) for s in ("A", None)]
    table = spark.createDataFrame(rows, BAR_SCHEMA).repartition(7)
    table.write.parquet(f"{tmp_path}/stock_data.parquet")
    folder = f"{jobs.job_folder(spark, 'stream_volume_spikes', str(tmp_path))}/state/alerts".removeprefix("file:")
    judgings = lambda: sorted(f for f in os.listdir(folder) if f.startswith("batch="))
    expected = [(None, 900), ("A", 900)]
    found = lambda: sorted(((r.symbol, r.volume) for r in continuous.stream_volume_spikes(spark, str(tmp_path)).collect()), key=str)
    assert found() == sorted(expected, key=str)
    assert judgings() == ["batch=0", "batch=1", "batch=3", "batch=6"]
    late = [("A", dt.date(2024, 2, 19), 1.0, 1.0, 1.0, 1.0, 90000)]  # the day before the spike
    spark.createDataFrame(late, BAR_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/stock_data.parquet")
    assert found() == sorted([(None, 900), ("A", 90000)], key=str)
    assert judgings() == ["batch=0", "batch=1", "batch=3", "batch=6", "batch=7"]
