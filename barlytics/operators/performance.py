"""How symbols did: trailing returns, closeness to the index, and what followed each signal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.copies import collapse_repeats
from barlytics.functions.series import round_half_away, running, safe_divide, series_window, simple_return, trailing
from barlytics.operators.indicators import rsi_value
from barlytics.operators.resampling import number, one_bar_a_day
from barlytics.operators.signals import rsi_zone


def trailing_returns(bars: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Each symbol's latest close and its return in percent over 1, 3 and 12 months and the year to date.

    Only closes above 0 up to ``as_of`` count.  A return compares the latest close
    with the last one on or before the day it looks back to; it is null when there
    is none, or no later close than that day's.  Without ``as_of`` no row is due.
    """
    until = F.lit(as_of).cast("date")
    back_to = {name: F.add_months(until, -months) for name, months in (("1m", 1), ("3m", 3), ("12m", 12))}
    back_to["ytd"] = F.date_sub(F.trunc(until, "year"), 1)
    days = one_bar_a_day(bars.where((number("close_price") > 0) & (F.col("date") <= until)), ["close_price"])
    latest = days.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        F.max_by("close_price", "date").alias("last_close"),
        *(F.max_by("close_price", F.when(F.col("date") <= day, F.col("date"))).alias(f"_{name}") for name, day in back_to.items()),
    )
    change = {name: (F.col("last_close") / F.col(f"_{name}") - 1) * 100 for name in back_to}
    returns = [F.when(F.col("last_date") > day, change[name]).alias(f"return_{name}_pct") for name, day in back_to.items()]
    return latest.select("symbol", "last_date", "last_close", *returns)


def index_correlation(bars: DataFrame, index: str = "^QXA") -> DataFrame:
    """Correlation and beta of each symbol's daily returns against the index's, over their common days.

    Days that a symbol has more than one row for are left out.  Both figures are
    null with fewer than two common days or when the index's returns are all
    equal, the correlation also when the symbol's are.
    """
    days = bars.where("symbol is not null and date is not null").groupBy("symbol", "date")
    days = days.agg(F.count(F.lit(1)).alias("rows"), F.max(number("close_price")).alias("close")).where("rows = 1")
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    returns = days.select("symbol", "date", simple_return(F.col("close"), previous).alias("own"))
    of_index = returns.where((F.col("symbol") == index) & F.col("own").isNotNull()).select("date", F.col("own").alias("market"))
    # One row per trading date at most, whatever the number of symbols.
    both = returns.where(F.col("symbol") != index).join(F.broadcast(of_index), "date", "left")
    own, market = (F.when(F.col("own").isNotNull() & F.col("market").isNotNull(), F.col(c)) for c in ("own", "market"))
    figures = both.groupBy("symbol").agg(
        F.count(market).alias("n_days"),
        safe_divide(F.covar_pop(own, market), F.stddev_pop(own) * F.stddev_pop(market)).alias("correlation"),
        safe_divide(F.covar_pop(own, market), F.var_pop(market)).alias("beta"),
        (F.min(own) < F.max(own)).alias("moves"),
        (F.min(market) < F.max(market)).alias("market_moves"),
    )
    return figures.select(
        "symbol",
        "n_days",
        F.when(F.col("moves") & F.col("market_moves"), F.col("correlation")).alias("correlation"),
        F.when(F.col("market_moves"), F.col("beta")).alias("beta"),
    )


def signal_outcomes(bars: DataFrame) -> DataFrame:
    """Every signal with the returns, in percent, from its close to the 5th and 20th row after it.

    Signals are the crossings of the 20-row and 50-row averages (``ma_up``,
    ``ma_down``), the first row of each overbought or oversold stretch of the RSI,
    and volume spikes; a row with several appears once for each.  All come from
    one pass over a series.
    """
    w = series_window()
    # A run of equal rows gives no signal after its 50th; 20 more keep the rows looked ahead to in place.
    rows = collapse_repeats(bars, ("symbol",), 50 + 20 + 1)
    close, volume = F.col("close_price"), F.col("volume")
    fast, slow = (round_half_away(F.avg(close).over(trailing(w, n)), 2) for n in (20, 50))
    rows = rows.select(
        "symbol",
        "date",
        "close_price",
        "volume",
        F.when(fast > slow, 1).when(fast < slow, -1).alias("side"),
        (close - F.lag(close).over(w)).alias("change"),
        (volume > 2.0 * F.avg(volume).over(trailing(w, 30))).alias("spike"),
        *(((safe_divide(F.lead(close, n).over(w), close) - 1) * 100).alias(f"return_{n}_pct") for n in (5, 20)),
        F.row_number().over(w).alias("place"),
    )
    by_place = Window.partitionBy("symbol").orderBy("place")
    earlier = by_place.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("changes", F.count("change").over(running(by_place)))
    # The frame counts changes, not rows: rows without one are no part of the RSI.
    last_changes = Window.partitionBy("symbol").orderBy("changes").rangeBetween(-13, 0)
    gain, loss = (F.when(F.col("change").isNotNull(), F.greatest(sign * F.col("change"), F.lit(0.0))) for sign in (1, -1))
    value = round_half_away(rsi_value(F.avg(gain).over(last_changes), F.avg(loss).over(last_changes)), 2)
    rows = rows.withColumn("rsi_14", value).withColumn("zone", F.when(F.col("change").isNotNull(), rsi_zone()))
    side_before, zone_before = (F.last(c, ignorenulls=True).over(earlier) for c in ("side", "zone"))
    rows = rows.withColumn("side_before", side_before).withColumn("zone_before", zone_before)
    found = F.array(
        F.when((F.col("side") == 1) & (F.col("side_before") == -1), "ma_up"),
        F.when((F.col("side") == -1) & (F.col("side_before") == 1), "ma_down"),
        F.when((F.col("zone") != "neutral") & ~F.col("zone").eqNullSafe(F.col("zone_before")), F.col("zone")),
        F.when(F.col("spike"), "volume_spike"),
    )
    return rows.select("symbol", "date", F.explode(F.array_compact(found)).alias("signal"), "close_price", "return_5_pct", "return_20_pct")


def outcomes_by_signal(outcomes: DataFrame) -> DataFrame:
    """Per signal, how often it occurred and the mean return after 5 and 20 rows."""
    means = [F.avg(f"return_{n}_pct").alias(f"mean_return_{n}_pct") for n in (5, 20)]
    return outcomes.groupBy("signal").agg(F.count(F.lit(1)).alias("occurrences"), *means)
