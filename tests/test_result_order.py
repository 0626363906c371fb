"""Results that people read come in order: charts by date, comparisons by close, report previews by their own rule."""

from __future__ import annotations

import pytest

from barlytics.plans import ingest, jobs
from barlytics.sources import storage


@pytest.mark.parametrize("job", [jobs.symbol_moving_averages, jobs.symbol_returns_volatility, jobs.symbol_rsi, jobs.symbol_volume_profile, jobs.return_direction, jobs.rsi_zones])
def test_charts_come_by_date(spark, odd_dir, job):
    dates = [r.date for r in job(spark, odd_dir).collect()]
    assert len(dates) > 20 and dates == sorted(dates)


def test_compared_symbols_come_by_close(spark, tables_dir):
    closes = [r.avg_close for r in jobs.compare_symbols(spark, tables_dir).collect()]
    known = [c for c in closes if c is not None]
    assert len(known) > 5 and closes == sorted(known, reverse=True) + [None] * (len(closes) - len(known))


@pytest.mark.parametrize("job", [jobs.moving_averages, jobs.returns_volatility, jobs.rsi_14])
def test_indicators_come_by_symbol_and_date_if_asked(spark, odd_dir, job):
    rows = job(spark, odd_dir, ordered=True).select("symbol", "date").collect()
    order = [(r.symbol is None, (r.symbol or "").encode(), r.date is None, str(r.date)) for r in rows]
    assert len(order) > 100 and order == sorted(order)


def test_report_previews(spark, tables_dir):
    ingest.feature_report(spark, tables_dir)
    folder = jobs.job_folder(spark, "feature_report", tables_dir)
    read = lambda name: [tuple(r) for r in storage.read_versioned(spark, f"{folder}/{name}_preview").collect()]
    assert read("moving_averages") == [tuple(r) for r in jobs.moving_averages(spark, tables_dir, ordered=True).limit(10).collect()]
    assert read("price_summary") == [tuple(r) for r in jobs.price_summary(spark, tables_dir).limit(10).collect()]
    assert read("top_volume_spikes") == [tuple(r) for r in jobs.top_volume_spikes(spark, tables_dir).limit(10).collect()]
