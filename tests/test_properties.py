"""Properties: results do not depend on layout, and series do not interact."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barlytics.functions.ranking import competition_rank
from barlytics.operators import indicators, market
from barlytics.sources.tables import read_bars, read_view_requests
from tests.bars import make_bars
from tests.compare import compare


def test_adding_a_symbol_changes_no_other_symbol(spark, tables_dir):
    bars = read_bars(spark, tables_dir)
    extra = make_bars(spark, [5.0, 6.0, 4.0, 9.0], symbol="ZZZ_NEW")
    before = indicators.bar_features(bars).toPandas()
    after = indicators.bar_features(bars.unionByName(extra))
    after = after.where(F.col("symbol").isNull() | (F.col("symbol") != "ZZZ_NEW")).toPandas()
    assert compare(before, after) is None


def test_appending_later_dates_keeps_earlier_values(spark):
    closes = [10.0 + (i * 7919 % 13) for i in range(80)]
    short = indicators.bar_features(make_bars(spark, closes[:60]))
    longer = indicators.bar_features(make_bars(spark, closes)).orderBy("date").limit(60)
    assert compare(short.toPandas(), longer.toPandas()) is None


def test_rsi_bounds_on_real_rows(spark, tables_dir):
    out = indicators.rsi(read_bars(spark, tables_dir))
    lo, hi = out.agg(F.min("rsi_14"), F.max("rsi_14")).first()
    assert 0.0 <= lo and hi <= 100.0


def test_competition_rank_matches_brute_force(spark):
    rng = random.Random(5)
    values = [rng.choice([None, 1.5, 2.0, 2.0, 3.25, -1.0, 10.0, 10.0, 0.0]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: r.rank for r in competition_rank(df, "v", buckets=4).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else 1 + sum(1 for w in values if w is not None and w > v)
        assert got[i] == expected


def test_approximate_counts_within_tolerance(spark, tables_dir):
    bars = read_bars(spark, tables_dir)
    approx = {r.date: r.n_symbols for r in market.approx_symbols_per_day(bars).collect()}
    exact = {
        r.date: r.n
        for r in bars.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count_distinct("symbol").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert approx[d] == n if n < 100 else abs(approx[d] - n) <= 0.05 * n
    views = market.approx_viewers_per_ticker(read_view_requests(spark, tables_dir)).collect()
    reqs = read_view_requests(spark, tables_dir)
    exact_s = {r.ticker: r.n for r in reqs.groupBy("ticker").agg(F.count_distinct("session_id").alias("n")).collect()}
    for r in views:
        n = exact_s[r.ticker]
        assert r.sessions == n if n < 100 else abs(r.sessions - n) <= 0.05 * n


def test_return_percentiles_within_rank_tolerance(spark, tables_dir):
    import math

    bars = read_bars(spark, tables_dir)
    got = {r.symbol: r for r in market.approx_return_percentiles(bars).collect()}
    rets = indicators.returns_volatility(bars, digits=12).toPandas()
    from barlytics.functions.series import series_window, simple_return

    w = series_window()
    raw = (
        bars.select("symbol", (simple_return(F.col("close_price"), F.lag("close_price").over(w)) * 100.0).alias("r"))
        .where(F.col("r").isNotNull())
        .toPandas()
    )
    assert len(rets) == len(raw)
    for sym, group in raw.groupby("symbol", dropna=False):
        row = got[None if (isinstance(sym, float) and math.isnan(sym)) else sym]
        values = sorted(group["r"].tolist())
        n = len(values)
        assert row.n_returns == n
        for q, name in [(0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == getattr(row, name)]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
