"""Weekly bars and market breadth on small tables with odd rows."""

from __future__ import annotations

import datetime as dt

from barlytics.operators.resampling import market_breadth, weekly_bars
from tests.bars import make_bars

COLUMNS = "symbol string, date date, open_price double, high_price double, low_price double, close_price double, volume long"
NAN = float("nan")


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)  # the 1st is a Monday


def test_weekly_bars(spark):
    rows = [
        ("A", day(2), None, 12.0, 9.0, 11.0, 100),
        ("A", day(3), 10.5, 14.0, 10.0, 13.0, 50),
        ("A", day(3), 10.5, 14.0, 10.0, 13.0, 50),  # an exact repeat
        ("A", day(3), 99.0, 99.0, 1.0, 99.0, None),  # loses to the row with a volume
        ("A", day(7), 13.0, NAN, 8.0, NAN, 5),
        ("A", day(8), None, None, None, None, None),
        (None, day(8), 1.0, 1.0, 1.0, 1.0, 1),
        ("A", None, 1.0, 1.0, 1.0, 1.0, 1),
    ]
    found = weekly_bars(spark.createDataFrame(rows, COLUMNS)).orderBy("week_start").collect()
    assert [tuple(r) for r in found] == [
        ("A", day(1), 10.5, 14.0, 8.0, 13.0, 155, 3),
        ("A", day(8), None, None, None, None, None, 1),
    ]


def test_market_breadth(spark):
    dates = [day(2), day(3), day(4)]
    bars = make_bars(spark, [10.0, 12.0, 12.0], symbol="A", dates=dates)
    bars = bars.union(make_bars(spark, [10.0, NAN, 9.0], symbol="B", dates=dates))
    bars = bars.union(make_bars(spark, [5.0, 0.0], symbol="C", dates=dates[1:]))
    found = market_breadth(bars.union(bars)).orderBy("date").collect()
    assert [tuple(r) for r in found] == [(day(2), 2, 0, 0, 0, 0), (day(3), 2, 1, 0, 0, 1), (day(4), 2, 0, 1, 1, 1)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert weekly_bars(empty).isEmpty() and market_breadth(empty).isEmpty()
