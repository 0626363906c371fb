"""Correlations of symbols that fall into several blocks."""

import datetime as dt

import numpy as np
import pytest

from barlytics.operators.correlations import return_correlations
from barlytics.schema import BAR_SCHEMA


@pytest.mark.parametrize("block_size", [2, 2048])
def test_pairs_within_and_across_blocks(spark, block_size):
    close = np.random.default_rng(4).uniform(5, 15, (7, 80))
    rows = [(f"S{s}", dt.date(2024, 1, 1) + dt.timedelta(days=d), 1.0, 1.0, 1.0, float(close[s, d]), 1) for s in range(7) for d in range(80)]
    found = {(r.symbol_a, r.symbol_b): (r.n_days, r.correlation) for r in return_correlations(spark.createDataFrame(rows, BAR_SCHEMA), block_size=block_size).collect()}
    expected = np.corrcoef(close[:, 1:] / close[:, :-1] - 1)
    assert set(found) == {(f"S{a}", f"S{b}") for a in range(7) for b in range(a + 1, 7)}
    assert all(n == 79 and c == pytest.approx(expected[int(a[1]), int(b[1])]) for (a, b), (n, c) in found.items())
