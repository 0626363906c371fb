"""Remove passages that an earlier document, or an earlier place, already holds.

Every window of words has an anchor, the run of words in it with the smallest
hash, and equal windows have equal anchors.  The suffixes that start at anchors
are put in order over the whole cluster.  Spark deals them out by ranges whose
bounds are prefixes of whatever length splits them evenly, so each range is a
subtree of the suffix tree that fits a task.  There the windows around the
anchors are put in order too.  Neighbours that agree in a whole window are leaves
below one deep internal node: a repeat, of which the first leaf is the original.

Windows that start side by side mostly share their anchor, and travel as one
stretch of text instead of one by one.  Most windows occur once; counting the
anchors tells which can repeat at all, and only these are written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window

from barlytics.llm.bitmap import build_bitmap, in_bitmap
from barlytics.llm.words import Words, column_bytes, portions
from barlytics.sources.workspace import materialize

_STRETCHES_AT_ONCE = 1 << 14


def _anchor_words(window: int) -> int:
    return max(1, window * 2 // 5)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every window, its anchor's word, and the hash of the run there (the smallest in the window)."""
    run = _anchor_words(window)
    at, hashes = words.runs(words.hashes(), run)
    by_word = np.zeros(len(words), np.uint64)
    by_word[at] = hashes
    starts = words.windows(window)
    best, width, wanted = np.arange(len(words)), 1, window - run + 1
    while width < wanted and len(starts):
        step = min(width, wanted - width)
        left, right = best[: len(best) - step], best[step:]
        best, width = np.where(by_word[left] <= by_word[right], left, right), width + step
    anchor = best[starts]
    return starts, anchor, by_word[anchor]


def _listed(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, wanted: bool = True) -> Iterator[pa.RecordBatch]:
    """The rows whose ``doc_id``, in the first column, the bitmap lets pass, or the others; rows without an id are others."""
    for batch in portions(batches):
        ids = batch.column(0)
        passed = in_bitmap(bitmap, pc.fill_null(ids, 0).to_numpy().view(np.uint64)) & pc.is_valid(ids).to_numpy(zero_copy_only=False)
        if (passed == wanted).any():
            yield batch.filter(pa.array(passed == wanted))


def _anchor_hashes(docs: DataFrame, originals: Broadcast, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _listed(batches, originals.value):
            _, anchor, hashes = _anchors(Words(*column_bytes(batch.column(1))), window)
            once = np.ones(len(anchor), bool)
            once[1:] = anchor[1:] != anchor[:-1]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[once].view(np.int64))], ["anchor"])

    return docs.mapInArrow(run, "anchor long")


def _stretches(docs: DataFrame, originals: Broadcast, bitmap: np.ndarray, window: int) -> DataFrame:
    """Windows side by side that share an anchor which may repeat: ``anchor`` and ``text`` (words with one space between), ``doc_id`` and ``at`` (number of the first word)."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _listed(batches, originals.value):
            words = Words(*column_bytes(batch.column(1)))
            starts, anchors, hashes = _anchors(words, window)
            passed = in_bitmap(shared.value, hashes)
            starts, anchors = starts[passed], anchors[passed]
            bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
            raw = words.data.tobytes()
            joined = b" ".join([raw[a:b] for a, b in zip(words.start.tolist(), words.end.tolist())])
            ends = np.cumsum(words.end - words.start + 1)
            begins = ends - (words.end - words.start + 1)

            def cut(first: np.ndarray, last: np.ndarray) -> pa.Array:
                return pa.array([joined[a:b] for a, b in zip(begins[first].tolist(), (ends[last] - 1).tolist())], pa.binary())

            for k in range(0, len(bounds) - 1, _STRETCHES_AT_ONCE):
                at = bounds[k : k + _STRETCHES_AT_ONCE + 1]
                first, last, anchor = starts[at[:-1]], starts[at[1:] - 1] + window - 1, anchors[at[:-1]]
                text = words.text[first]
                columns = [cut(anchor, anchor + _anchor_words(window) - 1), cut(first, last), batch.column(0).take(pa.array(text)), pa.array((first - words.first[text]).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "text", "doc_id", "at"])

    return docs.mapInArrow(run, "anchor binary, text binary, doc_id long, at int")


def _later_leaves(stretches: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``first`` and ``stop`` (word numbers, the end exclusive) of all windows that equal one before them; those side by side may be one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = Words(*column_bytes(batch.column(1).view(pa.string())))
            raw, starts = words.data.tobytes(), words.windows(window)
            suffixes = [raw[a:b] for a, b in zip(words.start[starts].tolist(), words.end[starts + window - 1].tolist())]
            row = words.text[starts]
            doc, at = batch.column(2).to_numpy()[row], batch.column(3).to_numpy()[row] + (starts - words.first[row])
            order = sorted(np.lexsort((at, doc)).tolist(), key=suffixes.__getitem__)
            new = np.array([True, *(suffixes[a] != suffixes[b] for a, b in zip(order, order[1:]))])
            order = np.array(order)
            original = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            later = np.sort(order[(doc[order] != doc[original]) | (at[order] != at[original])])
            joins = (np.diff(later) == 1) & (np.diff(row[later]) == 0)
            begin, end = later[np.r_[True, ~joins][: len(later)]], later[np.r_[~joins, True][: len(later)]]
            # The batches before and after may hold more windows of the outermost anchors.
            anchors = batch.column(0)
            outer = pc.or_(pc.equal(anchors, anchors[0]), pc.equal(anchors, anchors[len(anchors) - 1])).to_numpy(zero_copy_only=False)
            open_ = order[new & outer[row[order]]]
            columns = [np.r_[doc[begin], doc[open_]], np.r_[at[begin], at[open_]].astype(np.int32), np.r_[at[end], at[open_]].astype(np.int32) + np.int32(window)]
            suffix = pa.array([None] * len(begin) + [suffixes[i] for i in open_.tolist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), suffix], ["doc_id", "first", "stop", "suffix"])

    order = ["anchor", "doc_id", "at"]
    found = materialize(stretches.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "doc_id long, first int, stop int, suffix binary"), "repeated-windows")
    place = F.struct("doc_id", "first")
    # A batch leaves one place of each such window, however often it occurs.
    undecided = found.where("suffix is not null").withColumn("original", F.min(place).over(Window.partitionBy("suffix")))
    columns = ["doc_id", "first", "stop"]
    return found.where("suffix is null").select(columns).union(undecided.where(place > F.col("original")).select(columns))


def remove_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words left, with one space between) and ``kept_sha256``.

    A word goes if a window of ``window`` consecutive words covers it whose words
    also start earlier: in a document with a smaller id, or before in the same
    one.  Windows are judged on the input.  Words are what ASCII white space
    separates.  Null texts have no words; rows without an id are left whole and
    count for no other; repeated rows of one id count as one document.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    named = docs.where("doc_id is not null")
    # A later copy of a whole text goes whole, and can't be the first to hold anything.
    digests = materialize(named.select("doc_id", F.unhex(F.md5("text")).alias("digest")).where("digest is not null").distinct(), "text-digests")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("texts")).where("texts > 1")
    copies = materialize(digests.join(firsts, "digest").where("doc_id > first_id").select("doc_id").distinct(), "copied-ids")
    originals = digests.select("doc_id").join(copies, "doc_id", "left_anti")
    originals = docs.sparkSession.sparkContext.broadcast(build_bitmap(originals, "doc_id"))  # a copy that passes by chance does no harm

    repeated = _anchor_hashes(named, originals, window).groupBy("anchor").count().where("count > 1")
    places = _later_leaves(_stretches(named, originals, build_bitmap(repeated, "anchor"), window), window)
    places = places.select("doc_id", F.struct("first", "stop").alias("place"), F.lit(False).alias("whole"))
    places = places.unionByName(copies.select("doc_id", F.lit(None).alias("place"), F.lit(True).alias("whole")))
    removed = materialize(places.groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.max("whole").alias("whole")), "removed-places")
    touched = docs.sparkSession.sparkContext.broadcast(build_bitmap(removed, "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, offsets = column_bytes(batch.column(1))
            rows = []
            for a, b, places, whole in zip(offsets, offsets[1:], batch.column(2), batch.column(3).to_pylist()):
                words = data[a:b].tobytes().split()
                n = len(words)
                if whole and n >= window:
                    words = []
                elif places.is_valid and len(places):
                    first, stop = (np.minimum(column.to_numpy(), n) for column in places.values.flatten())
                    covered = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(stop, minlength=n + 1))
                    words = [words[i] for i in np.flatnonzero(covered[:n] == 0)]
                kept = b" ".join(words)
                rows.append((n, n - len(words), kept.decode("utf-8", "replace"), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    # Only the texts that lose words, and few others, are shuffled to meet their places.
    result = "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"
    changed = docs.mapInArrow(lambda batches: _listed(batches, touched.value), "doc_id long, text string").join(removed, "doc_id", "left")
    unchanged = docs.select("doc_id", "text", F.lit(None).cast("array<struct<first:int,stop:int>>").alias("places"), F.lit(False).alias("whole"))
    unchanged = unchanged.mapInArrow(lambda batches: run(_listed(batches, touched.value, wanted=False)), result)
    return changed.select("doc_id", "text", "places", "whole").mapInArrow(run, result).unionByName(unchanged)
