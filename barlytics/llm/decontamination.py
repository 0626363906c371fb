"""Find training documents that hold benchmark items, also lightly edited ones.

An item of L words of which a share is edited keeps most of its three-word
runs, since one edit breaks at most three.  So only an item's rarest runs serve
as seeds: as many as edits can break and some more, of which a copy must then
hold a known number.  Pairs of document and item with that many seeds are
aligned word by word (Smith-Waterman) where the seeds lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from barlytics.llm.bitmap import build_bitmap, in_bitmap, split_by_ids
from barlytics.llm.words import ALPHANUMERIC, Words, column_bytes, portions
from barlytics.sources.workspace import materialize

SEED_WORDS = 3
#: With a word edited, shorter items are common phrases rather than test questions: they only match word for word.
EDITABLE_WORDS = 8
MATCH, MISMATCH, GAP = 2, -1, -1


def _words(column: pa.Array) -> Words:
    return Words(*column_bytes(column), ALPHANUMERIC, lower=True)


def item_seeds(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``item_id``, ``words`` (their hashes), and ``seeds``: the hash of the run that starts at each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = _words(batch.column(1))
            hashes = words.hashes()
            at, runs = words.runs(hashes, SEED_WORDS)
            kept = np.flatnonzero(words.count >= SEED_WORDS)
            rows = [(hashes[a:b], runs[np.searchsorted(at, a) : np.searchsorted(at, b)]) for a, b in zip(words.first[kept], words.first[kept + 1])]
            lists = [pa.array([r[i].view(np.int64) for r in rows], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), *lists], ["item_id", "words", "seeds"])

    return items.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(run, "item_id long, words array<long>, seeds array<long>")


def find_runs(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``doc_id``, ``seed`` and ``at`` (word number) of every run of words that the bitmap lets pass."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = _words(batch.column(1))
            at, runs = words.runs(words.hashes(), SEED_WORDS)
            passed = in_bitmap(shared.value, runs)
            at, runs = at[passed], runs[passed]
            text = words.text[at]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(runs.view(np.int64)), pa.array((at - words.first[text]).astype(np.int32))], ["doc_id", "seed", "at"])

    return docs.mapInArrow(run, "doc_id long, seed long, at int")


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman: the identical words in the best local alignment, and the place in ``text`` after its last word.

    Cells hold the score in their high bits and the identical words in the low
    ones, and one anti-diagonal is computed at a time.
    """
    one = 1 << 32
    n, m = len(item), len(text)
    before, last = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best, end = 0, 0
    for d in range(2, n + m + 1):
        low, high = max(1, d - m), min(n, d - 1)
        i = slice(low, high + 1)
        same = item[low - 1 : high] == text[d - high - 1 : d - low][::-1]
        now = np.zeros(n + 1, np.int64)
        step = before[low - 1 : high] + np.where(same, MATCH * one + 1, MISMATCH * one)
        now[i] = np.maximum(np.maximum(step, np.maximum(last[low - 1 : high], last[i]) + GAP * one), 0)
        top = int(now[i].argmax()) + low
        if now[top] > best:
            best, end = int(now[top]), d - top
        before, last = last, now
    return best & (one - 1), end


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` for every item that a document holds.

    ``score`` is the share of the item's words that stand in its best alignment
    with the document, at least ``similarity``, or 1 for items of fewer than
    ``EDITABLE_WORDS`` words; ``end_word`` is the word number after it.  Case and
    punctuation do not count.  Items of one or two words stand in too many texts to
    tell anything; they, null and empty texts match nothing.  Repeated rows of a
    document are found as one; repeated items count as one.  Documents and items
    without an id are left out, and other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    seeded = materialize(item_seeds(items, item_id_column, item_text_column).distinct(), "benchmark-items")
    seeds = seeded.select("item_id", F.size("words").alias("length"), F.posexplode("seeds").alias("offset", "seed"))
    found = materialize(find_runs(docs, build_bitmap(seeds, "seed")), "benchmark-runs")

    edits = F.when(F.col("length") < EDITABLE_WORDS, 0).otherwise(F.floor(F.col("length") * (1 - similarity) + 1e-9))
    spare = F.greatest(F.col("length") - SEED_WORDS + 1 - SEED_WORDS * edits, F.lit(1))
    needed = F.ceil(spare / 2)  # of the rarest (edits * SEED_WORDS + needed) seeds, so many survive the edits
    known = found.groupBy("seed").agg(F.count("*").alias("places"))
    rarity = F.row_number().over(Window.partitionBy("item_id", "length").orderBy(F.coalesce("places", F.lit(0)), "offset"))
    rare = seeds.join(known, "seed", "left").withColumn("needed", needed).withColumn("rarity", rarity).where(F.col("rarity") <= edits * SEED_WORDS + F.col("needed"))
    rare = materialize(rare.select("item_id", "length", "offset", "seed", "needed"), "rare-seeds")

    block = F.floor((F.col("at") - F.col("offset")) / F.col("length"))
    pairs = found.join(rare, "seed").groupBy("doc_id", "item_id", "length", "needed").agg(F.count_distinct("offset").alias("hits"), F.collect_set(block).alias("blocks")).where("hits >= needed")
    pairs = pairs.join(seeded.withColumn("length", F.size("words")), ["item_id", "length"]).groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "words", "blocks")).alias("items"))
    pairs = materialize(pairs, "benchmark-candidates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = _words(batch.column(1))
            hashes = words.hashes().view(np.int64)
            rows = []
            for k, (doc_id, candidates) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                text = hashes[words.first[k] : words.first[k + 1]]
                for item in candidates:
                    wanted = np.array(item["words"], np.int64)
                    n, best = len(wanted), (0, 0)
                    slack = int(n * (1 - similarity)) + 1
                    for b in sorted(item["blocks"]):
                        start = max(0, b * n - slack)
                        same, end = align(wanted, text[start : (b + 2) * n + slack])
                        best = max(best, (same, -start - end))
                    if best[0] >= (similarity if n >= EDITABLE_WORDS else 1) * n:
                        rows.append((doc_id, item["item_id"], best[0] / n, -best[1]))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "score", "end_word"])

    # Stored between the two Python steps: a task with both takes two workers, and executors keep those for later jobs.
    candidates = materialize(split_by_ids(docs, pairs)[0].join(pairs, "doc_id").select("doc_id", "text", "items"), "benchmark-candidate-texts")
    held = candidates.mapInArrow(run, "doc_id long, item_id long, score double, end_word int")
    return held.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "end_word")).alias("best")).select("doc_id", "item_id", "best.*")
