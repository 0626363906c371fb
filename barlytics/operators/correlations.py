"""Pairwise correlation of daily returns between all symbols.

The result has one row per pair of symbols, so the work is quadratic in the
number of symbols by definition.  It is split into blocks: symbols are hashed
into ``B`` blocks of about ``block_size`` symbols, every symbol's returns are
packed into one row and copied to the ``B`` block pairs its block takes part in
(an ``explode``, no join), and each block pair is one ``applyInArrow`` group.  Inside a group the
returns form a date x symbol matrix, and the sums behind Pearson's formula
over common dates come from a few matrix products, one per statistic.  A
group holds at most two blocks of symbols whatever the table size.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.functions.series import simple_return
from barlytics.sources.workspace import materialize

# Ship this module's functions to the Python workers by value, so the block
# computation runs even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("n_days", T.LongType()),
        T.StructField("correlation", T.DoubleType()),
    ]
)
RESULT_ARROW = pa.schema([("symbol_a", pa.string()), ("symbol_b", pa.string()), ("n_days", pa.int64()), ("correlation", pa.float64())])

#: Symbols of a block that are compared with the other block at once.
_COLUMNS_AT_ONCE = 256


def unique_key_returns(bars: DataFrame) -> DataFrame:
    """Daily simple returns over (symbol, date) keys that have exactly one row."""
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    single = (
        keyed.groupBy("symbol", "date")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("close_price").alias("close_price"))
        .where(F.col("_n") == 1)
    )
    w = Window.partitionBy("symbol").orderBy("date")
    ret = simple_return(F.col("close_price"), F.lag("close_price").over(w))
    return single.select("symbol", "date", ret.alias("ret")).where(F.col("ret").isNotNull())


def _pair_stats(a: np.ndarray, ma: np.ndarray, b: np.ndarray, mb: np.ndarray):
    n = ma.T @ mb
    sa = a.T @ mb
    sb = ma.T @ b
    saa = (a * a).T @ mb
    sbb = ma.T @ (b * b)
    sab = a.T @ b
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = sab - sa * sb / n
        va = saa - sa * sa / n
        vb = sbb - sb * sb / n
        flat = (va <= 1e-12 * saa) | (vb <= 1e-12 * sbb) | (va <= 0) | (vb <= 0)
        corr = cov / np.sqrt(va * vb)
    corr = np.where(flat, np.nan, corr)
    return n, corr


def _block_pair(min_days: int):
    def compute(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("symbol")
        symbols, block = table["symbol"].combine_chunks(), table["_blk"].to_numpy()
        lo, hi = table["_lo"][0].as_py(), table["_hi"][0].as_py()
        series = table["days"].combine_chunks()
        day, ret = (c.to_numpy(zero_copy_only=False) for c in series.flatten().flatten())
        days, at = np.unique(day, return_inverse=True)
        x = np.full((len(days), len(symbols)), np.nan)
        x[at, np.repeat(np.arange(len(symbols)), np.diff(series.offsets.to_numpy()))] = ret
        m = (~np.isnan(x)).astype(float)
        x0 = np.nan_to_num(x)
        left, right = np.flatnonzero(block == lo), np.flatnonzero(block == hi)
        found = [RESULT_ARROW.empty_table()]
        for some in (left[i : i + _COLUMNS_AT_ONCE] for i in range(0, len(left), _COLUMNS_AT_ONCE)):
            n, corr = _pair_stats(x0[:, some], m[:, some], x0[:, right], m[:, right])
            wanted = n >= max(min_days, 0)
            if lo == hi:
                wanted &= some[:, None] < right
            i, j = np.nonzero(wanted)
            a, b = np.minimum(some[i], right[j]), np.maximum(some[i], right[j])
            c = corr[i, j]
            columns = [symbols.take(pa.array(a)), symbols.take(pa.array(b)), pa.array(n[i, j].astype(np.int64)), pa.array(c, mask=np.isnan(c))]
            found.append(pa.table(columns, schema=RESULT_ARROW))
        return pa.concat_tables(found)

    return compute


def return_correlations(bars: DataFrame, min_days: int = 60, block_size: int = 2048) -> DataFrame:
    """Pearson correlation of daily returns for every symbol pair with enough common days.

    Only (symbol, date) keys with exactly one row are used.  Pairs are
    ordered ``symbol_a < symbol_b`` by byte order; ``correlation`` is null
    when either return list has zero variance over the common days.
    """
    day = F.struct(F.unix_date("date").alias("day"), "ret")
    series = materialize(unique_key_returns(bars).groupBy("symbol").agg(F.collect_list(day).alias("days")), "return_series")
    blocks = max(1, math.ceil(series.count() / block_size))
    blocked = series.withColumn("_blk", F.pmod(F.xxhash64("symbol"), F.lit(blocks)))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    paired = blocked.select("*", other).select(
        "symbol",
        "days",
        "_blk",
        F.least("_blk", "_other").alias("_lo"),
        F.greatest("_blk", "_other").alias("_hi"),
    )
    return paired.groupBy("_lo", "_hi").applyInArrow(_block_pair(min_days), RESULT_SCHEMA)
