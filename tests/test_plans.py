"""Physical plans: one exchange per indicator, filters at the scan, no Python or single-task steps."""

from __future__ import annotations

import uuid

import pytest

from barlytics.operators import indicators, signals
from barlytics.plans import jobs
from barlytics.sources import storage
from barlytics.sources.tables import read_bars
from tests.compare import compare


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "op",
    [
        indicators.moving_averages,
        indicators.returns_volatility,
        indicators.rsi,
        indicators.all_volume_spikes,
        indicators.bar_features,
        signals.ma_crossovers,
        signals.max_drawdown,
        signals.spike_day_returns,
    ],
)
def test_repeats_combine_before_the_series_exchange(spark, tables_dir, op):
    plan = plan_of(op(read_bars(spark, tables_dir)))
    # Repeats are counted map-side, then the series is exchanged once by symbol.
    assert "partial_count" in plan or "partial_sum" in plan, plan
    assert plan.count("Exchange hashpartitioning(symbol#") <= 2, plan
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = plan_of(indicators.moving_averages(read_bars(spark, tables_dir)))
    read_schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "open_price" not in read_schema and "high_price" not in read_schema


def test_rows_are_counted_from_footers(spark, tables_dir):
    assert "PushedAggregation: [COUNT(*)]" in plan_of(jobs.row_count(spark, tables_dir))


def test_series_table_needs_no_shuffle_by_symbol(spark, tables_dir):
    bars = read_bars(spark, tables_dir)
    table = storage.save_series_table(bars, "series_" + uuid.uuid4().hex, buckets=8)
    for op in (indicators.moving_averages, indicators.returns_volatility, indicators.rsi):
        assert "Exchange" in plan_of(op(bars)) and "Exchange" not in plan_of(op(table))
    assert compare(indicators.rsi(table).toPandas(), indicators.rsi(bars).toPandas()) is None
