"""Trading signals derived from the indicators: crossings, zones, jumps, drawdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.copies import EXTRA, collapse_repeats, expand_repeats
from barlytics.functions.series import running, safe_divide, series_window, simple_return, trailing
from barlytics.operators import indicators
from barlytics.functions.series import round_half_away


def ma_crossovers(bars: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Days on which the fast moving average crosses the slow one.

    A row is ``above`` when the rounded fast average exceeds the rounded slow
    one and ``below`` when it is smaller; equal or missing averages have no
    state.  A row with a state crosses when the nearest earlier row of its
    series that has a state has the opposite one.
    """
    w = series_window()
    fast_col, slow_col = f"ma_{fast}", f"ma_{slow}"
    # Repeated rows never cross (they repeat the state before them), so the
    # crossings are found on the collapsed series.
    mas = indicators.moving_averages(
        bars, (fast, slow), carry=("symbol", "date", "close_price", "volume"), expand=False
    )
    state = F.when(F.col(fast_col) > F.col(slow_col), 1).when(F.col(fast_col) < F.col(slow_col), -1)
    with_state = mas.withColumn("_state", state)
    earlier = F.last("_state", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        with_state.withColumn("_before", earlier)
        .where(F.col("_state").isNotNull() & (F.col("_before") == -F.col("_state")))
        .select(
            "symbol",
            "date",
            F.when(F.col("_state") == 1, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
            fast_col,
            slow_col,
        )
    )


def rsi_zone(rsi_col: str = "rsi_14", upper: float = 70.0, lower: float = 30.0):
    """Zone label of a (rounded) RSI value; the bounds themselves are neutral."""
    c = F.col(rsi_col)
    return (
        F.when(c > F.lit(upper), F.lit("overbought"))
        .when(c < F.lit(lower), F.lit("oversold"))
        .otherwise(F.lit("neutral"))
    )


def rsi_zone_runs(bars: DataFrame, period: int = 14, upper: float = 70.0, lower: float = 30.0) -> DataFrame:
    """Maximal runs of consecutive RSI rows a symbol spends overbought or oversold.

    Runs are numbered by a running count of zone changes over the RSI rows in
    series order; grouping on (symbol, run) then reuses the symbol exchange.
    """
    w = series_window()
    # Collapsed RSI rows: a row standing for repeats adds them to its run's length.
    rows = indicators.rsi(bars, period, carry=("symbol", "date", "volume"), close_digits=None, expand=False)
    zoned = rows.withColumn("_zone", rsi_zone("rsi_14", upper, lower)).withColumn(
        "_pos", F.row_number().over(w)
    )
    changed = F.coalesce(F.lag("_zone").over(w) != F.col("_zone"), F.lit(True)).cast("int")
    runs = zoned.withColumn("_run", F.sum(changed).over(running(w))).where(F.col("_zone") != "neutral")
    grouped = runs.groupBy("symbol", "_run").agg(
        F.first("_zone").alias("zone"),
        F.min_by("date", "_pos").alias("start_date"),
        F.max_by("date", "_pos").alias("end_date"),
        F.sum(F.lit(1) + F.col(EXTRA)).cast("long").alias("bars"),
        F.max("rsi_14").alias("_max"),
        F.min("rsi_14").alias("_min"),
    )
    return grouped.select(
        "symbol",
        "zone",
        "start_date",
        "end_date",
        "bars",
        F.when(F.col("zone") == "overbought", F.col("_max")).otherwise(F.col("_min")).alias("peak_rsi"),
    )


def extreme_returns(bars: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Bars whose simple daily return is at least ``threshold`` in size.

    Large one-day moves flag unadjusted splits and bad prints.  The return is
    reported in percent, unrounded, with the previous close beside it.
    """
    w = series_window()
    rows = collapse_repeats(bars, ("symbol",), 2)
    with_prev = rows.withColumn("prev_close", F.lag("close_price").over(w))
    ret = simple_return(F.col("close_price"), F.col("prev_close"))
    return expand_repeats(
        with_prev.withColumn("_ret", ret)
        .where(F.abs(F.col("_ret")) >= F.lit(float(threshold)))
        .select(
            "symbol", "date", "prev_close", "close_price", (F.col("_ret") * 100.0).alias("daily_return_pct"), EXTRA
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the close per symbol, with its dates.

    Over rows with a close, the peak is the running maximum and the drawdown
    ``(1 - close / peak) * 100`` (0 when the peak is 0).  The trough is the
    first row reaching the largest drawdown; the peak date is the first row
    whose close set the peak in effect there.
    """
    w = series_window()
    # Repeats change neither the running peak nor the first row reaching a drawdown.
    closes = collapse_repeats(bars.where(F.col("close_price").isNotNull()), ("symbol",), 1)
    peak = F.max("close_price").over(running(w))
    staged = (
        closes.withColumn("_peak", peak)
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("_prior_peak", F.lag("_peak").over(w))
    )
    new_peak = F.col("_prior_peak").isNull() | (F.col("close_price") > F.col("_prior_peak"))
    drawdown = F.when(F.col("_peak") == 0, F.lit(0.0)).otherwise(
        (F.lit(1.0) - F.col("close_price") / F.col("_peak")) * 100.0
    )
    marked = staged.withColumn("_peak_date", F.when(new_peak, F.col("date"))).withColumn(
        "_peak_date", F.last("_peak_date", ignorenulls=True).over(running(w))
    ).withColumn("_dd", drawdown)
    # The first row with the largest drawdown: order by drawdown, then earliest position.
    best = F.max_by(
        F.struct(F.col("_dd"), F.col("date"), F.col("_peak_date")),
        F.struct(F.col("_dd"), -F.col("_pos")),
    )
    return marked.groupBy("symbol").agg(best.alias("_b")).select(
        "symbol",
        F.col("_b._dd").alias("max_drawdown_pct"),
        F.col("_b._peak_date").alias("peak_date"),
        F.col("_b.date").alias("trough_date"),
    )


def spike_day_returns(bars: DataFrame, window: int = 30, factor: float = 2.0) -> DataFrame:
    """Every volume spike with the same bar's daily return in percent (4 decimals).

    The spike rule and ratio are those of ``all_volume_spikes``; the return is
    the bar's simple return, null on a symbol's first row.  One window pass
    computes both.
    """
    w = series_window()
    avg = F.avg("volume").over(trailing(w, window))
    ret = simple_return(F.col("close_price"), F.lag("close_price").over(w))
    rows = collapse_repeats(bars, ("symbol",), window)
    staged = rows.select("symbol", "date", "volume", avg.alias("_avg"), ret.alias("_ret"), EXTRA)
    spikes = staged.where(F.col("volume") > F.lit(float(factor)) * F.col("_avg")).select(
        "symbol",
        "date",
        "volume",
        round_half_away(safe_divide(F.col("volume"), F.col("_avg")), 2).alias("vol_ratio"),
        round_half_away(F.col("_ret") * 100.0, 4).alias("daily_return_pct"),
        EXTRA,
    )
    return expand_repeats(spikes)
