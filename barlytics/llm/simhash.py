"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints within the radius agree on most of their bands of bits.  Grouping
by every choice of bands that may agree therefore brings each such pair
together, and a group holds at most 2**16 fingerprints because only the bits
outside the chosen bands are free.  Within a group the fingerprints are
compared in bit-sliced form: plane p holds bit p of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import xxhash
from pyspark.sql import DataFrame

from barlytics.llm.components import components
from barlytics.llm.words import column_bytes, portions
from barlytics.sources.workspace import materialize

BITS = 64
_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Bit b is set if it is set in over half the XXH64 values of the lower-cased word shingles; 0 without words."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words] * bool(words)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], "<u8")
    votes = np.zeros(BITS, np.int64)
    for a in range(0, len(hashes), _AT_ONCE):
        votes += np.unpackbits(hashes[a : a + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, offsets = column_bytes(batch.column(1))
            texts = (data[a:b].tobytes() for a, b in zip(offsets, offsets[1:]))
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(run, "doc_id long, fingerprint long")


def pairs_within(values: list[int], radius: int) -> list[tuple[int, int]]:
    """The pairs of ``values`` that differ in at most ``radius`` bits, by bit planes.

    The distances of one value to all later ones are counted together: a
    carry-save counter holds digit d of every distance in one integer.  Counters
    start so high that the first distance over the radius carries out of the top
    digit; once that has happened to all, the other planes are not looked at.
    """
    everyone = (1 << len(values)) - 1
    differ = reduce(lambda x, v: x | (v ^ values[0]), values, 0)
    planes = [(p, sum((v >> p & 1) << i for i, v in enumerate(values))) for p in range(BITS) if differ >> p & 1]
    digits = (radius + 1).bit_length()
    start = [everyone if ((1 << digits) - 1 - radius) >> d & 1 else 0 for d in range(digits)]
    found = []
    for i, value in enumerate(values[:-1]):
        later, beyond, count = everyone >> (i + 1) << (i + 1), 0, start.copy()
        for p, plane in planes:
            carry = plane ^ everyone if value >> p & 1 else plane
            for d in range(digits):
                count[d], carry = count[d] ^ carry, count[d] & carry
            beyond |= carry
            if later & ~beyond == 0:
                break
        near = later & ~beyond
        while near:
            lowest = near & -near
            found.append((value, values[lowest.bit_length() - 1]))
            near ^= lowest
    return found


def close_fingerprints(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the different values of ``fingerprint`` within the radius; a link may repeat."""
    width = max(16 // max(radius, 1), 1)
    bands = [((1 << min(width, BITS - at)) - 1) << at for at in range(0, BITS, width)]
    free = [reduce(int.__or__, chosen, 0) for chosen in combinations(bands, radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (~m & ((1 << BITS) - 1) for m in free)]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("agreed")) for i, m in enumerate(signed))))
    groups = distinct.select("fingerprint", keys.alias("key")).groupBy("key").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                values = np.array(members.as_py(), np.int64).view(np.uint64).tolist()
                if links := pairs_within(values, radius):
                    a, b = np.array(links, np.uint64).view(np.int64).T
                    yield pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], ["a", "b"])

    return groups.select("members").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts
    without words (null ones too) share fingerprint 0.  Repeated rows stay, each
    with the same result; a null ``doc_id`` never names a component unless the
    component has no other.  Other columns are ignored.
    """
    marked = materialize(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    classes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = components(close_fingerprints(classes, radius)).withColumnRenamed("node", "fingerprint")
    rooted = materialize(classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-roots")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
