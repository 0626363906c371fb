"""Long runs of repeated rows, windowed without putting them in one task.

Rows of a series that tie on every ordering column (date, close, volume)
sit next to each other.  Once such a run is longer than the largest trailing
frame, every further row of the run has the same frames as the last one
before it -- the same closes, returns of zero, unchanged volume -- so it has
exactly the same indicator values.  ``collapse_repeats`` therefore counts
repeats with a map-side aggregate (a hot group of copies shrinks to one row
per task before any shuffle), keeps at most ``keep`` rows of each run for the
windows, and records on the last kept row how many rows it also stands for.
``expand_repeats`` emits those rows again after the windows, streaming them
from the one row without sorting or buffering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRA = "_extra"
ORDER_COLUMNS = ["date", "close_price", "volume"]


def collapse_repeats(bars: DataFrame, keys: Sequence[str], keep: int) -> DataFrame:
    """Rows of ``keys`` + date, close and volume, with runs cut to ``keep`` rows.

    Input that is already collapsed (has ``_extra``) counts each row as
    ``1 + _extra`` rows.
    """
    cols = [*keys, *[c for c in ORDER_COLUMNS if c not in keys]]
    weight = F.lit(1) + F.coalesce(F.col(EXTRA), F.lit(0)) if EXTRA in bars.columns else F.lit(1)
    grouped = bars.groupBy(*cols).agg(F.sum(weight).cast("long").alias("_copies"))
    kept = grouped.withColumn("_kept", F.least(F.col("_copies"), F.lit(keep)))
    rows = kept.select(*cols, "_copies", "_kept", F.explode(F.sequence(F.lit(1), F.col("_kept"))).alias("_i"))
    extra = F.when(F.col("_i") == F.col("_kept"), F.col("_copies") - F.col("_kept")).otherwise(F.lit(0))
    return rows.select(*cols, extra.alias(EXTRA))


def expand_repeats(df: DataFrame) -> DataFrame:
    """Each row plus ``_extra`` more copies of it; the ``_extra`` column is dropped.

    The copies are generated in place, in one pass and without a shuffle: a
    row standing for ``n`` rows explodes into about sqrt(n) blocks of about
    sqrt(n) rows, so no array longer than sqrt(n) is built.
    """
    cols = [c for c in df.columns if c != EXTRA]
    total = F.lit(1).cast("long") + F.coalesce(F.col(EXTRA), F.lit(0)).cast("long")
    staged = df.withColumn("_total", total).withColumn(
        "_width", F.ceil(F.sqrt(F.col("_total").cast("double"))).cast("long")
    )
    blocks = staged.withColumn(
        "_block",
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("_total") / F.col("_width")).cast("long") - 1)),
    )
    size = F.least(F.col("_width"), F.col("_total") - F.col("_block") * F.col("_width"))
    rows = blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return rows.select(*cols)
