"""Price and volume indicators over each symbol's series.

Indicators are computed unrounded and rounded only in the final projection.
Every operator accepts ``keys``, the columns that identify a series; the
default is ``("symbol",)``, and the dashboard uses a request id instead so one
pass computes every requested view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.copies import EXTRA, collapse_repeats, expand_repeats
from barlytics.functions.series import (
    round_half_away,
    running,
    safe_divide,
    series_window,
    simple_return,
    trailing,
)

DEFAULT_KEYS = ("symbol",)


def _close_change(w) -> tuple[Column, Column]:
    previous = F.lag("close_price").over(w)
    return previous, F.col("close_price") - previous


def moving_averages(
    bars: DataFrame,
    windows: Sequence[int] = (20, 50),
    digits: int = 2,
    keys: Sequence[str] = DEFAULT_KEYS,
    carry: Sequence[str] = ("symbol", "date", "close_price"),
    expand: bool = True,
) -> DataFrame:
    """Trailing simple moving averages of close, one column ``ma_<n>`` per window.

    Short frames still give a value, so the first ``ma_50`` equals the first
    close.  All frames share one sort of the series.  Runs of repeated rows
    are windowed collapsed (see ``barlytics.functions.copies``); with
    ``expand=False`` the result stays collapsed, with ``_extra`` counts.
    """
    w = series_window(*keys)
    averages = [
        round_half_away(F.avg("close_price").over(trailing(w, n)), digits).alias(f"ma_{n}")
        for n in windows
    ]
    rows = collapse_repeats(bars, keys, max(windows))
    out = rows.select(*carry, *averages, EXTRA)
    return expand_repeats(out) if expand else out


def returns_volatility(
    bars: DataFrame,
    window: int = 20,
    digits: int = 4,
    keys: Sequence[str] = DEFAULT_KEYS,
    carry: Sequence[str] = ("symbol", "date", "close_price"),
    return_col: str = "daily_return_pct",
    volatility_col: str = "volatility_20d",
) -> DataFrame:
    """Simple daily return and its rolling sample deviation, both in percent.

    Rows without a return (a series' first row, a null close, or a null or
    zero previous close) are dropped before the deviation window, so the
    frame holds the last ``window`` returns.  A one-return frame has no
    deviation.
    """
    w = series_window(*keys)
    previous = F.lag("close_price").over(w)
    rows = collapse_repeats(bars, keys, window + 1)
    with_ret = rows.withColumn("_ret", simple_return(F.col("close_price"), previous)).where(
        F.col("_ret").isNotNull()
    )
    return expand_repeats(
        with_ret.select(
            *carry,
            round_half_away(F.col("_ret") * 100.0, digits).alias(return_col),
            round_half_away(F.stddev_samp("_ret").over(trailing(w, window)) * 100.0, digits).alias(
                volatility_col
            ),
            EXTRA,
        )
    )


def rsi_value(avg_gain: Column, avg_loss: Column) -> Column:
    """RSI from plain means of gains and losses; 100 when there is no loss."""
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + safe_divide(avg_gain, avg_loss))
    )


def rsi(
    bars: DataFrame,
    period: int = 14,
    digits: int = 2,
    close_digits: int | None = 2,
    keys: Sequence[str] = DEFAULT_KEYS,
    carry: Sequence[str] = ("symbol", "date"),
    rsi_col: str = "rsi_14",
    expand: bool = True,
) -> DataFrame:
    """Relative Strength Index from ``period``-row plain means (no smoothing).

    The change from the previous row is split into a gain and a loss; rows
    with no change (a series' first row or a null close on either side) are
    dropped before the means.  Unchanged days count in both means.
    """
    w = series_window(*keys)
    _, delta = _close_change(w)
    rows = collapse_repeats(bars, keys, period + 1)
    changes = rows.withColumn("_delta", delta).where(F.col("_delta").isNotNull())
    gain = F.when(F.col("_delta") > 0, F.col("_delta")).otherwise(F.lit(0.0))
    loss = F.when(F.col("_delta") < 0, -F.col("_delta")).otherwise(F.lit(0.0))
    frame = trailing(w, period)
    close = (
        F.col("close_price")
        if close_digits is None
        else round_half_away("close_price", close_digits).alias("close_price")
    )
    out = changes.select(
        *carry,
        close,
        round_half_away(rsi_value(F.avg(gain).over(frame), F.avg(loss).over(frame)), digits).alias(rsi_col),
        EXTRA,
    )
    return expand_repeats(out) if expand else out


def volume_ratios(
    bars: DataFrame,
    window: int = 30,
    keys: Sequence[str] = DEFAULT_KEYS,
    carry: Sequence[str] = ("symbol", "date", "volume"),
) -> DataFrame:
    """Trailing mean volume (current row included) and the volume ratio.

    Adds the unrounded ``_avg_volume`` so callers can test spike rules on it,
    ``avg_vol_30d`` rounded to a whole number and ``vol_ratio``, the volume
    divided by the unrounded mean, rounded to 2 decimals.  Runs of repeated
    rows come back collapsed, with ``_extra`` counting the rows a row also
    stands for; pass the result through ``expand_repeats`` after filtering.
    """
    w = series_window(*keys)
    avg = F.avg("volume").over(trailing(w, window))
    rows = collapse_repeats(bars, keys, window)
    return (
        rows.select(*carry, avg.alias("_avg_volume"), EXTRA)
        .withColumn("avg_vol_30d", round_half_away("_avg_volume", 0))
        .withColumn("vol_ratio", round_half_away(safe_divide(F.col("volume"), F.col("_avg_volume")), 2))
    )


def _strict_spike(factor: float) -> Column:
    return F.col("volume") > F.lit(float(factor)) * F.col("_avg_volume")


def all_volume_spikes(bars: DataFrame, window: int = 30, factor: float = 2.0) -> DataFrame:
    """Every bar whose volume exceeds ``factor`` times its trailing mean volume.

    The test uses the unrounded mean.  Since the mean includes the current
    row, a symbol's first two rows can never qualify.
    """
    ratios = volume_ratios(bars, window)
    return expand_repeats(
        ratios.where(_strict_spike(factor)).select("symbol", "date", "volume", "avg_vol_30d", "vol_ratio", EXTRA)
    )


def top_volume_spikes(
    bars: DataFrame,
    after: str = "2022-01-01",
    window: int = 30,
    factor: float = 2.0,
    k: int = 20,
) -> DataFrame:
    """The ``k`` largest volume spikes over all symbols after a cutoff date.

    Only bars dated strictly after ``after`` form the series, so the trailing
    mean restarts at the cutoff.  Ties in the rounded ratio are broken by
    symbol, then date.  Spark plans the ordered limit as a per-partition top-k
    followed by a merge, so no full sort of the qualifying rows happens.
    """
    scoped = bars.where(F.col("date") > F.lit(after).cast("date"))
    spikes = volume_ratios(scoped, window).where(_strict_spike(factor))
    return (
        expand_repeats(spikes.select("symbol", "date", "volume", "avg_vol_30d", "vol_ratio", EXTRA))
        .orderBy(F.col("vol_ratio").desc(), F.col("symbol").asc(), F.col("date").asc())
        .limit(k)
    )


def series_features(
    bars: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    ma_windows: Sequence[int] = (20, 50),
    volatility_window: int = 20,
    rsi_period: int = 14,
    volume_window: int = 30,
    factor: float = 2.0,
    return_digits: int = 4,
    rounded_spike: bool = False,
    counters: bool = False,
) -> DataFrame:
    """Every indicator for every row, in one pass over each series.

    Returns and RSI are defined over the rows that have a return (or a close
    change).  To give them per row without a join, each row carries a running
    count of such rows, and the deviation and RSI frames are range frames over
    that count.  A row without a return has a null return, which aggregates
    skip, so every frame holds exactly the last N defined values.

    The output has the key columns, ``date``, ``close_price``, ``volume``,
    ``ma_<n>``, ``daily_return_pct``, ``volatility``, ``rsi_14``,
    ``avg_vol_30d``, ``vol_ratio`` and ``spike``.  With ``rounded_spike`` the
    spike rule tests the rounded ratio (``> factor``); otherwise it tests the
    volume against the unrounded mean.
    """
    w = series_window(*keys)
    previous = F.lag("close_price").over(w)
    keep = max(*ma_windows, volume_window, volatility_window + 1, rsi_period + 1)
    rows = collapse_repeats(bars, keys, keep)
    base = rows.select(
        *keys,
        *[c for c in ("date", "close_price", "volume") if c not in keys],
        EXTRA,
        *[F.avg("close_price").over(trailing(w, n)).alias(f"_ma_{n}") for n in ma_windows],
        simple_return(F.col("close_price"), previous).alias("_ret"),
        (F.col("close_price") - previous).alias("_delta"),
        F.avg("volume").over(trailing(w, volume_window)).alias("_avg_volume"),
    )
    base = (
        base.withColumn("_ret_no", F.count("_ret").over(running(w)))
        .withColumn("_delta_no", F.count("_delta").over(running(w)))
        .withColumn("_pos", F.row_number().over(w))
    )
    by_ret = Window.partitionBy(*keys).orderBy("_ret_no").rangeBetween(1 - volatility_window, 0)
    by_delta = Window.partitionBy(*keys).orderBy("_delta_no").rangeBetween(1 - rsi_period, 0)
    gain = F.when(F.col("_delta") > 0, F.col("_delta")).when(F.col("_delta").isNotNull(), F.lit(0.0))
    loss = F.when(F.col("_delta") < 0, -F.col("_delta")).when(F.col("_delta").isNotNull(), F.lit(0.0))
    volatility = F.when(F.col("_ret").isNotNull(), F.stddev_samp("_ret").over(by_ret))
    rsi_raw = F.when(
        F.col("_delta").isNotNull(),
        rsi_value(F.avg(gain).over(by_delta), F.avg(loss).over(by_delta)),
    )
    avg_volume = F.col("_avg_volume")
    ratio = round_half_away(safe_divide(F.col("volume"), avg_volume), 2)
    if rounded_spike:
        spike = F.coalesce(ratio > F.lit(float(factor)), F.lit(False))
    else:
        spike = F.coalesce(
            (avg_volume != 0) & (F.col("volume") > F.lit(float(factor)) * avg_volume), F.lit(False)
        )
    out = base.select(
        *keys,
        *[c for c in ("date", "close_price", "volume") if c not in keys],
        *[round_half_away(f"_ma_{n}", 2).alias(f"ma_{n}") for n in ma_windows],
        round_half_away(F.col("_ret") * 100.0, return_digits).alias("daily_return_pct"),
        round_half_away(volatility * 100.0, return_digits).alias("volatility"),
        round_half_away(rsi_raw, 2).alias("rsi_14"),
        round_half_away(avg_volume, 0).alias("avg_vol_30d"),
        ratio.alias("vol_ratio"),
        spike.alias("spike"),
        *([F.col("_pos"), F.col("_ret_no"), F.col("_delta_no")] if counters else []),
        EXTRA,
    )
    if counters:
        # Positions index the collapsed series; callers that look rows up by
        # position keep the collapsed form and its ``_extra`` counts.
        return out
    return expand_repeats(out)


def bar_features(bars: DataFrame) -> DataFrame:
    """One wide feature row per bar over the whole history.

    Moving averages, return and 20-row volatility (4 decimals), RSI, trailing
    mean volume, volume ratio and the strict spike flag.
    """
    return series_features(bars).select(
        "symbol",
        "date",
        "close_price",
        "ma_20",
        "ma_50",
        "daily_return_pct",
        F.col("volatility").alias("volatility_20d"),
        "rsi_14",
        "avg_vol_30d",
        "vol_ratio",
        "spike",
    )
