"""Ranking of a whole column without moving it into one partition.

``Window.orderBy`` without a partition sends every row to a single task.
``competition_rank`` instead ranks the distinct values: they are cut into
buckets by approximate quantiles, each bucket is ranked on its own, and the
offset of a bucket is the count of all rows in the buckets before it, taken
from a table with one row per bucket.  Rows join back to their value, so a
value shared by many rows is one row while ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.sources.workspace import materialize


def _numeric(df: DataFrame, col: str) -> Column:
    """A double that orders like ``col`` (dates become day numbers)."""
    if isinstance(df.schema[col].dataType, T.DateType):
        return F.unix_date(F.col(col)).cast("double")
    return F.col(col).cast("double")


def _bucket_bounds(values: DataFrame, col: str, buckets: int) -> list:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    numeric = values.select(_numeric(values, col).alias("_key"))
    bounds = numeric.approxQuantile("_key", probs, 0.001)
    return sorted(set(b for b in bounds if b is not None))


def competition_rank(
    df: DataFrame,
    col: str,
    rank_col: str = "rank",
    descending: bool = True,
    buckets: int = 64,
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a strictly better ``col``.

    Equal values share a rank and the next rank skips.  Rows whose value is
    null get a null rank.  ``col`` must be numeric or a date.  The distinct
    values are written once to the checkpoint folder, so finding bucket bounds
    and ranking read them instead of recomputing the input.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
    values = materialize(values, "rank_values")
    bounds = _bucket_bounds(values, col, buckets)
    as_double = _numeric(values, col)
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(as_double > F.lit(b), 1).otherwise(0)
    if descending:
        bucket = F.lit(len(bounds)) - bucket
    values = values.withColumn("_bucket", bucket)
    per_bucket = values.groupBy("_bucket").agg(F.sum("_rows").alias("_bucket_rows"))
    # One row per bucket: at most ``buckets`` rows, so one task is enough.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset")
    )
    order = F.col(col).desc() if descending else F.col(col).asc()
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked_values = (
        values.withColumn("_better", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_bucket")
        .select(col, (F.col("_offset") + F.col("_better") + 1).cast("int").alias(rank_col))
    )
    return df.join(ranked_values, on=col, how="left")
