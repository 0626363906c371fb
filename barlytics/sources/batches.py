"""Tables that grow by batches: plain Parquet with one folder per batch.

A batch is written once, as large as what it brings, and never touches earlier
ones.  Writing a batch again replaces its folder, so a batch that is replayed
after a stop counts once.  What a key's rows amount to (the latest, the sum) is
worked out by a grouped aggregate when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barlytics.sources.storage import path_exists

BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of the table with the number of their ``batch``; none before the first batch."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)
