"""Order-free comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return out


def _sort_key(row):
    key = []
    for x in row:
        if x is None:
            key.append((0, ""))
        elif isinstance(x, bool):
            key.append((2, str(x)))
        elif isinstance(x, int):
            key.append((1, x))
        elif isinstance(x, float):
            if x != x:
                key.append((3, "nan"))
            elif x.is_integer() and abs(x) < 2**53:
                key.append((1, int(x)))
            else:
                key.append((1, float(f"{x:.6g}")))
        else:
            key.append((2, str(x)))
    return key


def _close(a, b, rel: float, near: float) -> str:
    if a is None or b is None:
        return "ok" if a is None and b is None else "bad"
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return "ok" if a == b else "bad"
        if a == "nan" or b == "nan":
            return "ok" if a == b else "bad"
        a, b = float(a), float(b)
        if a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b)):
            return "ok"
        return "near" if abs(a - b) <= near else "bad"
    return "ok" if a == b else "bad"


def _last_units(rows: list[tuple], near: float) -> list[float]:
    """For each column, one unit of its last decimal if all its numbers are rounded, at most ``near``; else 0."""
    units = []
    for column in zip(*rows):
        numbers = [x for x in column if isinstance(x, float) and math.isfinite(x)]
        rounded = (d for d in range(2, 7) if all(math.isclose(x, round(x, d), rel_tol=1e-12, abs_tol=1e-12) for x in numbers))
        digits = next(rounded, None)
        units.append(0.0 if digits is None else min(near, 1.01 * 10**-digits))
    return units


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9, near: float = 0.0101,
            max_near_fraction: float = 0.002) -> str | None:
    """None when equal as multisets (floats within tolerance), else a description."""
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}"
    a = sorted(rows_of(spark_pdf), key=_sort_key)
    b = sorted(rows_of(ref_pdf), key=_sort_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    near_rows, units = 0, _last_units(b, near)
    for x, y in zip(a, b):
        outcomes = [_close(u, v, rel, unit) for u, v, unit in zip(x, y, units)]
        if "bad" in outcomes:
            return f"rows differ: {x} vs {y}"
        if "near" in outcomes:
            near_rows += 1
    if near_rows > max(1, max_near_fraction * len(a)):
        return f"{near_rows} rows differ in the last rounded digit"
    return None
