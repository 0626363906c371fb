"""Prices made comparable across splits and dividends, and a bar table made one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.operators.quality import sanity_reasons
from barlytics.operators.resampling import number, one_bar_a_day
from barlytics.schema import BAR_COLUMNS, PRICE_COLUMNS


def _product_after(step: Column, key: str) -> Column:
    """The product of ``step`` over the key's later dates, 1 if there are none."""
    later = Window.partitionBy(key).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.product(step).over(later), F.lit(1.0))


def split_adjustments(bars: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Days on which the close jumped by a whole factor and stayed there, and prices adjusted for them.

    The jump may miss the whole number by ``tolerance`` of it.  The close of the
    day after must confirm it against the day before, so a single bad print is no
    split.  ``split_ratio`` is null on other days; prices before a split are
    divided by it.
    """
    days = one_bar_a_day(bars).withColumn("priced", F.coalesce(F.col("close_price") > 0, F.lit(False)))
    series = Window.partitionBy("symbol", "priced").orderBy("date")
    c = F.when(F.col("priced"), F.col("close_price"))
    days = days.select("*", F.lag(c, 2).over(series).alias("a"), F.lag(c).over(series).alias("b"), F.lead(c).over(series).alias("d"))
    a, b, d = F.col("a"), F.col("b"), F.col("d")
    jump = F.greatest(b, c) / F.least(b, c)
    n = F.round(jump)
    whole = (n >= 2) & (F.abs(jump / n - 1) <= tolerance)
    ratio = F.when(whole & (c < b) & (a / d >= (n + 1) / 2), n).when(whole & (c > b) & (d / a >= (n + 1) / 2), 1 / n)
    days = days.withColumn("split_ratio", ratio)
    days = days.withColumn("factor", 1 / _product_after(F.coalesce("split_ratio", F.lit(1.0)), "symbol"))
    return days.select("symbol", "date", "split_ratio", "factor", *((F.col(p) * F.col("factor")).alias(p) for p in PRICE_COLUMNS))


def adjust_downloads(fetches: DataFrame, frames: DataFrame) -> DataFrame:
    """The bars of every successful download at adjusted prices.

    Downloads that came unadjusted are multiplied, date by date, by what the splits
    and dividends on later dates of the same download make of a price.  A
    dividend counts against the nearest earlier close, and not at all when there is
    none or it is no larger than the dividend.
    """
    wanted = fetches.where("status = 'ok'").select("fetch_id", "auto_adjust")
    rows = frames.dropDuplicates(["fetch_id", "date"]).join(wanted, "fetch_id")
    before = Window.partitionBy("fetch_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("paid_from", F.last(number("close"), ignorenulls=True).over(before))
    dividend, splits = F.col("dividends"), F.col("stock_splits")
    split_part = F.when(splits > 0, 1 / splits).otherwise(1.0)
    dividend_part = F.when((dividend > 0) & (dividend < F.col("paid_from")), 1 - dividend / F.col("paid_from")).otherwise(1.0)
    factor = F.when(F.col("auto_adjust"), 1.0).otherwise(_product_after(split_part * dividend_part, "fetch_id"))
    prices = [(F.col(p.removesuffix("_price")) * F.col("factor")).alias(p) for p in PRICE_COLUMNS]
    return rows.withColumn("factor", factor).select("fetch_id", F.col("ticker").alias("symbol"), "date", *prices, "volume", "factor")


def judge_bars(bars: DataFrame) -> DataFrame:
    """Every different row of the bar table with what repairing the table does to it.

    ``clean_symbol`` is the symbol without outer spaces and in capitals (a-z only).
    ``n_rows`` counts the row's copies and ``n_kept`` is 1 for the row that stands
    for its clean symbol and date: the one with the largest volume, ties by the
    larger prices.  ``reason`` says why the other copies are left out: a missing
    key, the first price or volume rule broken, ``superseded`` or ``repeated``.
    """
    lower = "abcdefghijklmnopqrstuvwxyz"
    clean = F.translate(F.trim("symbol"), lower, lower.upper())
    broken = F.filter(sanity_reasons(), lambda r: r.isin("bad_price", "high_below_low", "outside_range", "negative_volume"))
    no_key = clean.isNull() | (clean == "") | F.col("date").isNull()
    versions = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("n_rows"))
    versions = versions.select("*", clean.alias("clean_symbol"), F.when(no_key, "null_key").otherwise(F.get(broken, F.lit(0))).alias("fault"))
    order = [F.desc_nulls_last(c) for c in ("volume", "close_price", "open_price", "high_price", "low_price", "symbol")]
    sound = versions.where("fault is null").withColumn("place", F.row_number().over(Window.partitionBy("clean_symbol", "date").orderBy(*order)))
    first = F.col("place") == 1
    sound = sound.withColumn("n_kept", first.cast("int")).withColumn("reason", F.when(first, "repeated").otherwise("superseded"))
    faulty = versions.where("fault is not null").withColumn("n_kept", F.lit(0)).withColumn("reason", F.col("fault"))
    columns = ["clean_symbol", *BAR_COLUMNS, "n_rows", "n_kept", "reason"]
    return sound.select(columns).unionByName(faulty.select(columns))
