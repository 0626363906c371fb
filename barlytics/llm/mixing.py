"""Mix sources to target weights: capped water-filling, then seeded repetition of documents.

Every source gets a share of the wanted words in proportion to its weight, but
at most so many passes (epochs) over its own words; what a capped source leaves
over goes to the others by weight.  A source's whole passes repeat all of its
documents, and the rest of its target is one more copy of documents in random
order, up to the one that brings the total nearest to the target.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from barlytics.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that share a slot of the random order, on average.
SLOT_ROWS = 1000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycle_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Adds ``weight``: the given weights in turn, over the sources by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source_size``, ``weight``).

    With the sources in the order in which they reach their caps, the common
    level (words per unit of weight) is the highest one that any prefix of capped
    sources leaves to the rest, so one pass replaces repeated redistribution.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everyone = Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = lambda column: F.sum(column).over(everyone) - F.coalesce(F.sum(column).over(before), F.lit(0.0))
    words_left = F.col("wanted") - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    sources = sources.withColumn("wanted", F.sum("source_size").over(everyone) * F.lit(float(share)))
    levels = sources.where("weight > 0").withColumn("level", words_left / rest(F.col("weight")))
    levels = levels.withColumn("level", F.max("level").over(everyone))
    filled = levels.withColumn("target", F.least(cap, F.col("level") * F.col("weight"))).drop("level")
    return filled.unionByName(sources.where("weight <= 0 or weight is null").withColumn("target", F.lit(0.0))).drop("wanted")


def _with_copies(docs: DataFrame, sized: DataFrame, weights, share: float, max_epochs: float) -> DataFrame:
    """Adds ``copies`` and the source's figures to ``docs`` (``source``, ``size``, ``chance``, ``order_id``), whose sizes ``sized`` holds."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    planned = fill_targets(weights(sources), share, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = planned.select(F.col("source").alias("of_source"), "source_size", "target", F.floor(passes).alias("whole"), (F.col("target") - F.floor(passes) * F.col("source_size")).alias("more"), F.ceil(F.col("rows") / SLOT_ROWS).alias("slots"))
    planned = materialize(planned, "source-targets")
    slot = F.pmod("chance", "slots")

    # A slot is a stretch of the random order.  Only the slot that the target ends in needs its documents in order.
    slots = sized.join(planned, F.col("source").eqNullSafe(F.col("of_source"))).groupBy("of_source", slot.alias("slot")).agg(F.sum("size").alias("slot_size"), F.first("more").alias("more"))
    before = F.coalesce(F.sum("slot_size").over(Window.partitionBy("of_source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = slots.withColumn("before", before).where("before <= more").groupBy(F.col("of_source").alias("source")).agg(F.max("slot").alias("last_slot"), F.max("before").alias("before"))
    planned = materialize(planned.join(last, F.col("of_source").eqNullSafe(F.col("source"))).drop("source"), "last-slots")

    placed = docs.join(planned, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("slot", slot)
    outside = placed.where("slot <> last_slot").withColumn("extra", F.col("slot") < F.col("last_slot"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("chance", "order_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    inside = placed.where("slot = last_slot").withColumn("extra", F.col("before") + so_far - F.col("size") / 2 <= F.col("more"))
    return outside.unionByName(inside).withColumn("copies", (F.col("whole") + ((F.col("more") > 0) & F.col("extra")).cast("long")).cast("int"))


def mix_sources(docs: DataFrame, weights=cycle_weights, share: float = 1.5, max_epochs: float = 2.0, seed: int = 11, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words times copies).

    ``weights`` adds a column ``weight`` to the table of sources (one row each,
    null is a source too); ``share`` is the mix's size relative to all documents.
    Texts without words have size 0 and are copied like others.  Repeated rows
    count once each and may differ in copies by one.  The order is drawn from
    ``seed`` and ``doc_id``, so reruns agree.  Other columns are ignored.
    """
    sized = docs.select(F.col(id_column).alias("order_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), F.xxhash64(F.lit(seed), F.col(id_column)).alias("chance"))
    sized = materialize(sized, "document-sizes")
    mixed = _with_copies(sized, sized, weights, share, max_epochs)
    return mixed.select(F.col("order_id").alias("doc_id"), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, weights=cycle_weights, share: float = 1.5, max_epochs: float = 2.0, seed: int = 11, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it, which may be never.

    The number of copies follows from a document's source and place in the random
    order, so texts are neither joined nor shuffled.
    """
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    row = row.select("row", F.col("row")[id_column].alias("order_id"), F.col("row")[source_column].alias("source"), word_count(F.col("row")[text_column]).alias("size"), F.xxhash64(F.lit(seed), F.col("row")[id_column]).alias("chance"))
    sized = materialize(row.drop("row"), "document-sizes")
    mixed = _with_copies(row, sized, weights, share, max_epochs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
