"""Market-wide views: calendar gaps, breadth and return distributions.

The approximate operators use HyperLogLog and quantile sketches, so only
small sketches cross the shuffle.  Where exact answers are needed
on small groups, the groups whose estimate is small are recounted exactly;
those groups are small by construction, so the recount is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.copies import EXTRA, collapse_repeats, expand_repeats
from barlytics.functions.ranking import competition_rank
from barlytics.functions.series import series_window, simple_return

# Groups whose estimated distinct count is below this are counted exactly.
EXACT_BELOW = 200


def missing_days(bars: DataFrame) -> DataFrame:
    """Market dates inside each symbol's span on which it has no bar.

    Market dates are the distinct dates of the whole table.  Each date gets
    its position in the calendar, each symbol's span becomes a range of
    positions, and the expected (symbol, date) rows are generated from the
    range and matched with equi-joins only.  The calendar has one row per
    trading date, so it is broadcast.
    """
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select("symbol", "date")
    present = keyed.distinct()
    calendar = competition_rank(
        bars.select("date").where(F.col("date").isNotNull()).distinct(), "date", rank_col="_pos", descending=False
    )
    calendar = F.broadcast(calendar)
    spans = present.groupBy("symbol").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    first = calendar.select(F.col("date").alias("_first"), F.col("_pos").alias("_first_pos"))
    last = calendar.select(F.col("date").alias("_last"), F.col("_pos").alias("_last_pos"))
    expected = (
        spans.join(first, "_first")
        .join(last, "_last")
        .select("symbol", F.explode(F.sequence("_first_pos", "_last_pos")).alias("_pos"))
        .join(calendar, "_pos")
        .select("symbol", "date")
    )
    return expected.join(present, ["symbol", "date"], "left_anti")


def _hybrid_distinct(rows: DataFrame, group: str, item: str, rsd: float, alias: str) -> DataFrame:
    """Per ``group``: approximate distinct ``item`` count, exact for small groups."""
    est = rows.groupBy(group).agg(F.approx_count_distinct(item, rsd).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select(group)
    exact = (
        rows.join(small, group, "left_semi")
        .select(group, item)
        .distinct()
        .groupBy(group)
        .agg(F.count(item).alias("_exact"))
    )
    return est.join(exact, group, "left").select(
        group, F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias(alias)
    )


def approx_symbols_per_day(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Market breadth: estimated number of distinct symbols with a bar on each date."""
    dated = bars.where(F.col("date").isNotNull())
    counted = _hybrid_distinct(dated.where(F.col("symbol").isNotNull()), "date", "symbol", rsd, "n_symbols")
    dates = dated.select("date").distinct()
    return dates.join(counted, "date", "left").select(
        "date", F.coalesce(F.col("n_symbols"), F.lit(0)).cast("long").alias("n_symbols")
    )


def approx_return_percentiles(
    bars: DataFrame, quantiles=(0.01, 0.05, 0.5, 0.95, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per symbol, the number of daily returns and approximate return percentiles.

    Returns are the unrounded simple returns in percent.  The sketch keeps a
    rank error of about ``n / accuracy``.
    """
    w = series_window()
    rows = collapse_repeats(bars, ("symbol",), 2)
    rets = expand_repeats(
        rows.select(
            "symbol",
            (simple_return(F.col("close_price"), F.lag("close_price").over(w)) * 100.0).alias("_r"),
            EXTRA,
        ).where(F.col("_r").isNotNull())
    )
    agg = rets.groupBy("symbol").agg(
        F.count("_r").alias("n_returns"),
        F.percentile_approx("_r", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return agg.select("symbol", "n_returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_viewers_per_ticker(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per requested ticker: exact distinct requests and estimated distinct sessions."""
    unique = requests.dropDuplicates(["request_id"])
    counts = unique.groupBy("ticker").agg(F.count(F.lit(1)).alias("requests"))
    sessions = _hybrid_distinct(unique, "ticker", "session_id", rsd, "sessions")
    return counts.join(sessions, "ticker", "left").select(
        "ticker", "requests", F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions")
    )
