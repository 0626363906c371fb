"""Weekly bars and per-date market breadth, from one bar per symbol and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICES = ("close_price", "open_price", "high_price", "low_price")


def number(name: str) -> Column:
    """The column with null in place of NaN."""
    return F.when(~F.isnan(name), F.col(name)).alias(name)


def one_bar_a_day(bars: DataFrame, prices: Sequence[str] = PRICES) -> DataFrame:
    """The bar with the largest volume of each symbol and day; ties go to the larger prices, in their order.

    Rows without a symbol or date are left out, and NaN counts as null, the
    smallest value.  Repeated rows meet in a map-side aggregate, so many copies of
    a day never fill a task.
    """
    best = F.max(F.struct("volume", *(number(p) for p in prices))).alias("best")
    return bars.where("symbol is not null and date is not null").groupBy("symbol", "date").agg(best).select("symbol", "date", "best.*")


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and week (Monday to Sunday) with at least one day.

    The open is that of the earliest day that has one, the close that of the
    latest; part weeks count too.
    """
    day_of = lambda price: F.when(F.col(price).isNotNull(), F.col("date"))
    return (
        one_bar_a_day(bars)
        .groupBy("symbol", F.trunc("date", "week").alias("week_start"))
        .agg(
            F.min_by("open_price", day_of("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", day_of("close_price")).alias("close_price"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("trading_days"),
        )
    )


def market_breadth(bars: DataFrame, window: int = 50) -> DataFrame:
    """Per date, how many symbols rose, fell or stood still, and how many closed above their trailing average.

    Only closes above 0 count, and each is compared with the symbol's previous
    one, however long ago.  A symbol's first day is only in ``symbols``.  A close
    is above the average when it exceeds it by more than rounding errors do.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    days = one_bar_a_day(bars.where(number("close_price") > 0), ["close_price"])
    mean = F.avg("close_price").over(series.rowsBetween(1 - window, 0))
    days = days.select("date", "close_price", F.lag("close_price").over(series).alias("previous"), mean.alias("mean"))
    close, previous = F.col("close_price"), F.col("previous")
    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(close > previous).alias("advancing"),
        F.count_if(close < previous).alias("declining"),
        F.count_if(close == previous).alias("unchanged"),
        F.count_if(previous.isNotNull() & (close > F.col("mean") * (1 + 1e-9))).alias("above_ma_50"),
    )
