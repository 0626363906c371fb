"""Data-quality checks on the bar table: repeats, conflicting keys, broken bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.schema import BAR_COLUMNS, PRICE_COLUMNS

# Reasons a bar fails validation, in the order they are reported.
SANITY_REASONS = [
    "null_key",
    "null_price",
    "bad_price",
    "high_below_low",
    "outside_range",
    "null_volume",
    "negative_volume",
]


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """Collapse rows equal in all seven columns (null equals null) to one.

    The hash aggregate combines repeats on the map side, so a group of many
    copies shrinks before the shuffle.
    """
    return bars.select(*BAR_COLUMNS).distinct()


def duplicate_bar_keys(bars: DataFrame) -> DataFrame:
    """(symbol, date) keys with more than one row, exact repeats told from conflicts."""
    versions = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    keys = versions.groupBy("symbol", "date").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return keys.where(F.col("n_rows") > 1).select(
        "symbol", "date", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting")
    )


def _any(conds: list):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _reason_checks() -> list:
    o, h, l, c = (F.col(x) for x in PRICE_COLUMNS)
    prices = [o, h, l, c]

    def bad(p):
        return p.isNotNull() & ((p <= 0) | F.isnan(p))

    def outside(p):
        return p.isNotNull() & l.isNotNull() & h.isNotNull() & ((p < l) | (p > h))

    return [
        F.col("symbol").isNull() | F.col("date").isNull(),
        _any([p.isNull() for p in prices]),
        _any([bad(p) for p in prices]),
        F.coalesce(h < l, F.lit(False)),
        outside(o) | outside(c),
        F.col("volume").isNull(),
        F.coalesce(F.col("volume") < 0, F.lit(False)),
    ]


def sanity_reasons() -> Column:
    """The names of all basic price and volume rules that a bar breaks."""
    return F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in zip(_reason_checks(), SANITY_REASONS)])
    )


def bar_sanity_flags(bars: DataFrame) -> DataFrame:
    """Rows breaking any basic price or volume rule, with the list of reasons."""
    return bars.select(*BAR_COLUMNS, sanity_reasons().alias("reasons")).where(F.size("reasons") > 0)


def sanity_reason_counts(flags: DataFrame) -> DataFrame:
    """Number of flagged rows per reason."""
    return flags.select(F.explode("reasons").alias("reason")).groupBy("reason").count()
