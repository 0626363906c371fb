"""Spikes, returns and the one-symbol charts against rules read row by row in plain Python, over the stored tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from barlytics.plans import continuous, jobs
from barlytics.sources.tables import read_bars
from tests.compare import compare
from tests.test_brute_force import mean, rnd, series_key


@pytest.fixture(params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def series(spark, folder):
    """Each symbol's (symbol, date, close, volume) rows in series order."""
    found = {}
    for r in read_bars(spark, folder).select("symbol", "date", "close_price", "volume").collect():
        found.setdefault(r.symbol, []).append(tuple(r))
    return {symbol: sorted(rows, key=series_key) for symbol, rows in found.items()}


def test_spikes_of_all_symbols(spark, folder):
    rows = []
    for own in series(spark, folder).values():
        for i, (symbol, date, _, volume) in enumerate(own):
            usual = mean([r[3] for r in own[max(0, i - 29) : i + 1]])
            if volume is not None and volume > 2 * usual:
                rows.append((symbol, date, volume, rnd(usual, 0), rnd(volume / usual, 2)))
    expected = pd.DataFrame(rows, columns=["symbol", "date", "volume", "avg_vol_30d", "vol_ratio"])
    for job in (jobs.all_volume_spikes, continuous.stream_volume_spikes):
        got = job(spark, folder).toPandas()
        assert compare(got, expected) is None, compare(got, expected)
