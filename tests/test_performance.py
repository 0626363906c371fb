"""Trailing returns, index correlation, signal outcomes and adjusted prices on hand-computed rows."""

from __future__ import annotations

import datetime as dt

import pytest

from barlytics.operators import indicators, signals
from barlytics.operators.adjustments import adjust_downloads, judge_bars, split_adjustments
from barlytics.operators.performance import index_correlation, outcomes_by_signal, signal_outcomes, trailing_returns
from barlytics.schema import BAR_SCHEMA
from tests.bars import make_bars

NAN = float("nan")


def test_trailing_returns_look_back_to_the_last_close(spark):
    dates = [dt.date(2023, 3, 30), dt.date(2023, 12, 29), dt.date(2024, 2, 29), dt.date(2024, 3, 29), dt.date(2024, 4, 1)]
    bars = make_bars(spark, [10.0, 20.0, 40.0, 50.0, NAN], dates=dates)
    bars = bars.union(make_bars(spark, [7.0, 8.0], symbol="OLD", dates=dates[:2]))
    found = {r.symbol: tuple(r)[1:] for r in trailing_returns(bars.union(bars), "2024-03-31").collect()}
    assert found["AAA"] == (dates[3], 50.0, 25.0, 150.0, 400.0, 150.0)
    assert found["OLD"][:4] == (dates[1], 8.0, None, None)
    assert found["OLD"][4] == pytest.approx(100 / 7) and found["OLD"][5] is None
    assert trailing_returns(bars.limit(0), None).isEmpty()


def test_index_correlation(spark):
    market = [100.0, 110.0, 99.0, 108.9]
    twice = [10.0, 12.0, 9.6, 11.52]  # each return is twice the index's
    bars = make_bars(spark, market, symbol="I").union(make_bars(spark, twice, symbol="A"))
    bars = bars.union(make_bars(spark, [5.0] * 4, symbol="FLAT")).union(make_bars(spark, [5.0], symbol="NEW"))
    found = {r.symbol: tuple(r)[1:] for r in index_correlation(bars, "I").collect()}
    assert set(found) == {"A", "FLAT", "NEW"}
    assert found["A"] == (3, pytest.approx(1.0), pytest.approx(2.0))
    assert found["FLAT"] == (3, None, pytest.approx(0.0)) and found["NEW"] == (0, None, None)
    assert {tuple(r)[1:] for r in index_correlation(bars, "absent").collect()} == {(0, None, None)}


def test_signal_outcomes_follow_the_signals_of_each_query(spark):
    closes = [50 + 20 * ((i // 25) % 2) + (i * 7) % 5 for i in range(160)] + [60.0] * 90 + [float(60 + i) for i in range(30)]
    volumes = [100 + 900 * (i % 37 == 36) for i in range(160)] + [100] * 120
    dates = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(160)] + [dt.date(2024, 7, 1)] * 90
    dates += [dt.date(2024, 8, 1) + dt.timedelta(i) for i in range(30)]
    bars = make_bars(spark, [float(c) for c in closes], volumes, dates=dates)
    rows = signal_outcomes(bars).collect()
    kinds = lambda *names: sorted((r.signal, r.date) for r in rows if r.signal in names)
    assert kinds("ma_up", "ma_down") == sorted(("ma_" + r.direction, r.date) for r in signals.ma_crossovers(bars).collect())
    assert kinds("overbought", "oversold") == sorted((r.zone, r.start_date) for r in signals.rsi_zone_runs(bars).collect())
    assert kinds("volume_spike") == [("volume_spike", r.date) for r in indicators.all_volume_spikes(bars).orderBy("date").collect()]
    for row in rows:
        if row.date.month != 7:  # the place of a row among equal ones does not show
            at = dates.index(row.date)
            for n, found in ((5, row.return_5_pct), (20, row.return_20_pct)):
                assert found == (pytest.approx((closes[at + n] / closes[at] - 1) * 100) if at + n < len(closes) else None)
    assert sum(r.occurrences for r in outcomes_by_signal(signal_outcomes(bars)).collect()) == len(rows)


def test_splits_adjust_earlier_prices_and_bad_prints_do_not(spark):
    bars = make_bars(spark, [100.0, 102.0, 51.0, 0.0, 50.0, 5.0, 50.0, 150.0, 151.0])
    found = split_adjustments(bars).orderBy("date").collect()
    assert [r.split_ratio for r in found] == [None, None, 2.0, None, None, None, None, pytest.approx(1 / 3), None]
    assert [r.factor for r in found] == pytest.approx([1.5, 1.5, 3, 3, 3, 3, 3, 1, 1])
    assert found[0].close_price == pytest.approx(150.0)
    assert split_adjustments(bars.limit(0)).isEmpty()


def test_downloads_are_adjusted_by_their_own_later_events(spark):
    fetches = spark.createDataFrame([(1, "ok", False), (2, "ok", True), (3, "error", False)], "fetch_id long, status string, auto_adjust boolean")
    day = [dt.date(2024, 1, n) for n in (2, 3, 4, 5)]
    events = [(None, 0.0, 0.0), (100.0, 0.0, 0.0), (50.0, 0.0, 2.0), (49.0, 5.0, 0.0)]
    rows = [(f, "A", d, c, c, c, c, 10, div, split) for f in (1, 1, 2, 3) for d, (c, div, split) in zip(day, events)]
    schema = "fetch_id long, ticker string, date date, open double, high double, low double, close double, volume long, dividends double, stock_splits double"
    found = adjust_downloads(fetches, spark.createDataFrame(rows, schema)).orderBy("fetch_id", "date").collect()
    assert [r.fetch_id for r in found] == [1] * 4 + [2] * 4
    assert [r.factor for r in found] == pytest.approx([0.45, 0.45, 0.9, 1, 1, 1, 1, 1])
    assert [r.close_price for r in found[:4]] == [None, *map(pytest.approx, (45.0, 45.0, 49.0))]


def test_judged_bars_keep_one_row_a_key(spark):
    day = dt.date(2024, 1, 2)
    rows = [
        ("abc ", day, 1.0, 2.0, 1.0, 2.0, 50),
        ("ABC", day, 1.0, 2.0, 1.0, 1.5, 80),
        ("ABC", day, 1.0, 2.0, 1.0, 1.5, 80),
        ("ABC", day, 1.0, 2.0, 1.0, -1.0, 900),
        ("é", day, None, None, None, None, None),
        ("  ", day, 1.0, 2.0, 1.0, 2.0, 50),
        ("ABC", None, 1.0, 2.0, 1.0, 2.0, 50),
    ]
    judged = judge_bars(spark.createDataFrame(rows, BAR_SCHEMA)).collect()
    assert {(r.clean_symbol, r.volume) for r in judged if r.n_kept} == {("ABC", 80), ("é", None)}
    left = {}
    for r in judged:
        left[r.reason] = left.get(r.reason, 0) + r.n_rows - r.n_kept
    assert left == {"repeated": 1, "superseded": 1, "bad_price": 1, "null_key": 2}
