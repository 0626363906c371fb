"""Small bar tables built inside tests."""

from __future__ import annotations

import datetime as dt

from barlytics.schema import BAR_SCHEMA


def weekdays(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def make_bars(spark, closes, volumes=None, symbol="AAA", start=dt.date(2024, 1, 2), dates=None):
    """One symbol's bars with open, high and low equal to close."""
    volumes = volumes if volumes is not None else [100] * len(closes)
    dates = dates or weekdays(start, len(closes))
    rows = [(symbol, d, c, c, c, c, v) for d, c, v in zip(dates, closes, volumes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)
