"""Per-row indicators against a plain-Python reading of the rules, on odd random series.

The series are made up for the test: null and zero closes, null and zero
volumes, exact copies of rows, null dates and a null symbol.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from barlytics.operators import indicators
from barlytics.schema import BAR_SCHEMA
from tests.compare import compare


def rnd(x, d):
    if x is None:
        return None
    y = x * 10**d
    r = math.floor(abs(y) + 0.5) * (1 if y >= 0 else -1)
    return r / 10**d + 0.0


def mean(values):
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


def stdev(values):
    vals = [v for v in values if v is not None]
    if len(vals) < 2:
        return None
    m = sum(vals) / len(vals)
    return math.sqrt(sum((v - m) ** 2 for v in vals) / (len(vals) - 1))


def series_key(row):
    _, d, c, v = row
    return (d is None, d or dt.date.min, c is not None, c or 0.0, v is not None, v or 0)


def expected_features(rows):
    out = []
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r[0], []).append(r)
    for sym, group in by_symbol.items():
        s = sorted(group, key=series_key)
        closes = [r[2] for r in s]
        vols = [r[3] for r in s]
        rets, deltas = [], []
        for i, c in enumerate(closes):
            p = closes[i - 1] if i > 0 else None
            rets.append((c - p) / p if c is not None and p is not None and p != 0 else None)
            deltas.append(c - p if c is not None and p is not None else None)
        kept_r = [i for i, x in enumerate(rets) if x is not None]
        kept_d = [i for i, x in enumerate(deltas) if x is not None]
        for i, r in enumerate(s):
            avg_v = mean(vols[max(0, i - 29): i + 1])
            vol = None
            if rets[i] is not None:
                k = kept_r.index(i)
                vol = stdev([rets[j] for j in kept_r[max(0, k - 19): k + 1]])
            rsi = None
            if deltas[i] is not None:
                k = kept_d.index(i)
                window = [deltas[j] for j in kept_d[max(0, k - 13): k + 1]]
                ag = mean([x if x > 0 else 0.0 for x in window])
                al = mean([-x if x < 0 else 0.0 for x in window])
                rsi = 100.0 if al == 0 else 100.0 - 100.0 / (1.0 + ag / al)
            ratio = None if avg_v in (None, 0) or vols[i] is None else vols[i] / avg_v
            spike = bool(avg_v not in (None, 0) and vols[i] is not None and vols[i] > 2 * avg_v)
            out.append(
                (
                    sym,
                    r[1],
                    r[2],
                    rnd(mean(closes[max(0, i - 19): i + 1]), 2),
                    rnd(mean(closes[max(0, i - 49): i + 1]), 2),
                    rnd(rets[i] * 100 if rets[i] is not None else None, 4),
                    rnd(vol * 100 if vol is not None else None, 4),
                    rnd(rsi, 2),
                    rnd(avg_v, 0),
                    rnd(ratio, 2),
                    spike,
                )
            )
    cols = [
        "symbol", "date", "close_price", "ma_20", "ma_50", "daily_return_pct",
        "volatility_20d", "rsi_14", "avg_vol_30d", "vol_ratio", "spike",
    ]
    return pd.DataFrame(out, columns=cols)


def random_rows(seed: int):
    rng = random.Random(seed)
    rows = []
    start = dt.date(2023, 1, 2)
    for sym in ["A", "B", None, "a "]:
        n = rng.randint(40, 110)
        price = rng.uniform(5, 500)
        for i in range(n):
            price *= math.exp(rng.gauss(0, 0.03))
            close = round(price, 3)
            roll = rng.random()
            if roll < 0.05:
                close = None
            elif roll < 0.08:
                close = 0.0
            volume = rng.choice([None, 0] + [rng.randint(1, 10_000) for _ in range(20)])
            date = start + dt.timedelta(days=i)
            if rng.random() < 0.03:
                date = None
            row = (sym, date, close, close, close, close, volume)
            rows.append(row)
            if rng.random() < 0.08:
                rows.append(row)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bar_features_match_brute_force(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, BAR_SCHEMA).repartition(3)
    got = indicators.bar_features(df).toPandas()
    expected = expected_features([(r[0], r[1], r[5], r[6]) for r in rows])
    assert compare(got, expected, rel=1e-9) is None, compare(got, expected, rel=1e-9)


@pytest.mark.parametrize("seed", [4])
def test_row_dropping_operators_match_brute_force(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    full = expected_features([(r[0], r[1], r[5], r[6]) for r in rows])
    rets = full[full["daily_return_pct"].notna()][
        ["symbol", "date", "close_price", "daily_return_pct", "volatility_20d"]
    ]
    assert compare(indicators.returns_volatility(df).toPandas(), rets.reset_index(drop=True)) is None
    rsi = full[full["rsi_14"].notna()][["symbol", "date", "close_price", "rsi_14"]].copy()
    rsi["close_price"] = [rnd(c, 2) for c in rsi["close_price"]]
    assert compare(indicators.rsi(df).toPandas(), rsi.reset_index(drop=True)) is None


def long_run_rows(seed: int):
    """Made-up series with runs of copies far longer than any frame."""
    rng = random.Random(seed)
    rows = []
    start = dt.date(2023, 1, 2)
    for sym in ["A", None]:
        price = 50.0
        for i in range(70):
            # Prices on a 1/256 grid add up exactly, so no mean lands on a
            # rounding tie that depends on summation order.
            price = round(price * math.exp(rng.gauss(0, 0.05)) * 256) / 256
            close = price if i % 17 else rng.choice([None, 0.0, price])
            volume = rng.choice([None, 0, rng.randint(1, 5000)])
            row = (sym, start + dt.timedelta(days=i), close, close, close, close, volume)
            copies = rng.choice([1, 1, 1, 2, 55, 130]) if i % 9 == 0 else 1
            rows.extend([row] * copies)
    return rows


@pytest.mark.parametrize("seed", [11, 12])
def test_long_runs_of_copies_match_brute_force(spark, seed):
    rows = long_run_rows(seed)
    df = spark.createDataFrame(rows, BAR_SCHEMA).repartition(4)
    got = indicators.bar_features(df).toPandas()
    expected = expected_features([(r[0], r[1], r[5], r[6]) for r in rows])
    assert compare(got, expected, rel=1e-9) is None, compare(got, expected, rel=1e-9)
    rets = expected[expected["daily_return_pct"].notna()][
        ["symbol", "date", "close_price", "daily_return_pct", "volatility_20d"]
    ]
    assert compare(indicators.returns_volatility(df).toPandas(), rets.reset_index(drop=True)) is None
    spikes = expected[expected["spike"]][["symbol", "date"]]
    assert len(indicators.all_volume_spikes(df).toPandas()) == len(spikes)
