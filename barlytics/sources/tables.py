"""Read the stored input tables of a tables folder.

Each table is a Parquet dataset named ``<table>.parquet`` inside the folder.
Reads select the columns of the known schema, so later projections prune the
scan and filters reach it as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``tables_dir`` with its declared schema.

    An explicit schema skips footer inference and fixes the column types the
    operators rely on.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def counting_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` whose Parquet scans answer a plain ``COUNT(*)`` from the files' footers.

    The minimum and maximum of a column stay with the ordinary scan: where a row
    group holds only nulls its footer has none, and Spark then gives up.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table ``stock_data``."""
    return read_table(spark, tables_dir, "stock_data")


def read_vendor_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vendor_frames")


def read_fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_requests")


def read_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_lines")


def read_view_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_requests")
