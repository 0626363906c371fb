"""Continuous jobs over the landing tables of a folder.

Each job streams its table (``<table>.parquet`` in ``tables_dir``, a file or
a folder of files) in a few micro-batches, keeps its state and
checkpoint under the session's work folder, and returns the maintained
result once it has caught up.  Calling a job again resumes from its
checkpoint and processes only files that landed since.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from barlytics.plans.jobs import job_folder
from barlytics.schema import BAR_SCHEMA, VENDOR_SCHEMA, VIEW_REQUEST_SCHEMA
from barlytics.sources.tables import table_path
from barlytics.streaming import jobs as streams


#: Micro-batches that it takes at most to read a whole table.
BATCHES = 8


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name``, ``files_per_batch`` at a time.

    Each batch looks at what earlier ones stored, so with batches of one size the
    work would grow with the square of the table.  Unless told otherwise, a batch
    therefore takes an equal share of the files that lie there now.
    """
    path = table_path(tables_dir, name) + "*"
    if files_per_batch is None:
        files_per_batch = max(1, math.ceil(len(spark.read.schema(schema).parquet(path).inputFiles()) / BATCHES))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _folders(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    folder = job_folder(spark, job, tables_dir)
    return f"{folder}/state", f"{folder}/checkpoint"


def stream_upsert_bars(spark: SparkSession, tables_dir: str, stop_after_batches=None) -> DataFrame:
    """Latest-bars table kept current as vendor rows land."""
    state, ck = _folders(spark, "stream_upsert_bars", tables_dir)
    src = table_stream(spark, tables_dir, "vendor_frames", VENDOR_SCHEMA)
    return streams.stream_upsert_bars(src, state, ck, stop_after_batches)


def stream_first_deliveries(spark: SparkSession, tables_dir: str, stop_after_batches=None) -> DataFrame:
    """Each bar as first delivered, emitted once."""
    state, ck = _folders(spark, "stream_first_deliveries", tables_dir)
    src = table_stream(spark, tables_dir, "vendor_frames", VENDOR_SCHEMA)
    return streams.stream_first_deliveries(src, state, ck, stop_after_batches)


def stream_download_counts(spark: SparkSession, tables_dir: str, stop_after_batches=None) -> DataFrame:
    """Running per-ticker counts of delivered rows and downloads."""
    state, ck = _folders(spark, "stream_download_counts", tables_dir)
    src = table_stream(spark, tables_dir, "vendor_frames", VENDOR_SCHEMA)
    return streams.stream_download_counts(src, state, ck, stop_after_batches)


def stream_volume_spikes(spark: SparkSession, tables_dir: str, stop_after_batches=None) -> DataFrame:
    """Volume-spike alerts kept current as bars arrive."""
    state, ck = _folders(spark, "stream_volume_spikes", tables_dir)
    src = table_stream(spark, tables_dir, "stock_data", BAR_SCHEMA)
    return streams.stream_volume_spikes(src, state, ck, stop_after_batches)


def stream_view_counts(spark: SparkSession, tables_dir: str, stop_after_batches=None) -> DataFrame:
    """Dashboard requests per ticker per hour, counted as they land."""
    state, ck = _folders(spark, "stream_view_counts", tables_dir)
    src = table_stream(spark, tables_dir, "view_requests", VIEW_REQUEST_SCHEMA)
    return streams.stream_view_counts(src, state, ck, stop_after_batches)
