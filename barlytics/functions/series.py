"""The bar series: ordering, trailing frames, rounding and guarded division.

A series is one symbol's rows in date order.  Rows with a null date sort last,
and rows that share a date are ordered by close price and then volume, nulls
first, so every window sees the same row order however the data is laid out.
An N-row frame is the current row and up to N-1 preceding rows of its series;
there is no calendar, so a 20-row frame is 20 stored rows whatever their dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

def series_order() -> list[Column]:
    """Ordering of rows within a series: date (nulls last), then close and volume (nulls first)."""
    return [
        F.col("date").asc_nulls_last(),
        F.col("close_price").asc_nulls_first(),
        F.col("volume").asc_nulls_first(),
    ]


def in_series_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` sorted by ``keys`` (symbol and date unless named), nulls last, then by their other columns."""
    first = list(keys) or ["symbol", "date"]
    return rows.orderBy(*(F.col(c).asc_nulls_last() for c in [*first, *(c for c in rows.columns if c not in first)]))


def series_window(*partition_cols: str | Column) -> WindowSpec:
    """Window over one series: partitioned by symbol, or by the given keys."""
    keys = list(partition_cols) or ["symbol"]
    return Window.partitionBy(*keys).orderBy(*series_order())


def trailing(window: WindowSpec, rows: int) -> WindowSpec:
    """The current row and up to ``rows - 1`` preceding rows of ``window``."""
    return window.rowsBetween(1 - rows, Window.currentRow)


def running(window: WindowSpec) -> WindowSpec:
    """All rows of the series up to and including the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def round_half_away(col: Column | str, digits: int = 0) -> Column:
    """Round a double half away from zero by scaling, then rounding to a whole.

    Scaling first rounds the binary value that is stored (1.005 is really
    1.00499..., so it becomes 1.0), which is how SQL engines that round
    doubles arithmetically behave.  ``F.round(x, d)`` instead rounds the
    shortest decimal text of the double and would give 1.01.  Adding 0.0 turns
    a negative zero into zero.
    """
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.round(c) + F.lit(0.0)
    scale = float(10**digits)
    return F.round(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that yields null for a zero or null divisor."""
    return F.try_divide(numerator, denominator)


def simple_return(close: Column, previous: Column) -> Column:
    """Simple return ``(close - previous) / previous``; null on a zero divisor."""
    return safe_divide(close - previous, previous)
