"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted in rounds, and most parts keep their entry from one round
to the next.  So each part remembers its few closest entries with a lower bound
on the distance to each, and one bound for all others.  Entries that move take
their way off the bounds; only entries whose bound no longer shows them to be
further away than the part's own are measured again, on whole numbers.  How many
entries a part remembers follows from how many had to be measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, ShortType, StructField, StructType

from barlytics.llm.vectors import as_integers, as_lists, from_lists, is_whole
from barlytics.sources.workspace import materialize

#: Numbers of entries that a part can remember, and the one to begin with.
REMEMBERED, AT_FIRST = (4, 8, 16, 32, 64), 16
#: The remembered entries should settle this share of the parts that the outer bound leaves to them.
SETTLED = 0.98
#: If the outer bound fails for more parts than this, more entries are remembered.
OPEN = 0.1
_AT_ONCE = 1 << 11


def _below(squared: np.ndarray) -> np.ndarray:
    """The root as a float that is certainly no larger."""
    return _under(np.sqrt(squared))


def _under(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def _above(squared: np.ndarray) -> np.ndarray:
    return np.nextafter(np.sqrt(squared), np.inf)


@dataclass
class Places:
    """Where the same part of several vectors stands: its entry ``code``, the entries ``near`` it and their ``lower`` bounds in order, and the ``outer`` bound."""

    code: np.ndarray
    near: np.ndarray
    lower: np.ndarray
    outer: np.ndarray

    def narrowed(self, width: int) -> Places:
        """The same with ``width`` remembered entries; missing ones get an endless distance, as the outer bound covers them."""
        gap = width - self.near.shape[1]
        if gap > 0:
            near = np.pad(self.near, ((0, 0), (0, gap)))
            return Places(self.code, near, np.pad(self.lower, ((0, 0), (0, gap)), constant_values=np.inf), self.outer)
        if gap < 0:
            return Places(self.code, self.near[:, :width], self.lower[:, :width], np.minimum(self.outer, self.lower[:, width]))
        return self


def measure_all(x: np.ndarray, book: np.ndarray, width: int) -> tuple[Places, np.ndarray]:
    """Compare parts (whole numbers held as doubles) with every entry; also returns the squared distances."""
    apart = (x**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * (x @ book.T)
    code = apart.argmin(axis=1)
    if width < len(book):
        order = np.argpartition(apart, width, axis=1)
        near, outer = order[:, :width], _below(np.take_along_axis(apart, order[:, width : width + 1], 1)[:, 0])
    else:
        near, outer = np.broadcast_to(np.arange(len(book)), apart.shape), np.full(len(x), np.inf, np.float32)
    distance = np.take_along_axis(apart, near, 1)
    order = distance.argsort(axis=1)
    places = Places(code, np.take_along_axis(near, order, 1), _below(np.take_along_axis(distance, order, 1)), outer)
    return places.narrowed(width), apart[np.arange(len(x)), code]


def follow(x: np.ndarray, book: np.ndarray, moved: np.ndarray, old: Places, width: int) -> tuple[Places, np.ndarray, np.ndarray]:
    """Compare parts again after the entries have ``moved`` so far at most; also returns squared distances and how many entries each part had to look at."""
    lower = _under(old.lower - moved[old.near])
    outer = _under(old.outer - moved.max())
    best = ((x - book[old.code]) ** 2).sum(axis=1)
    reach = _above(best)
    open_, code = outer <= reach, old.code.copy()
    doubtful = (lower <= reach[:, None]) & ~open_[:, None]
    row, rank = np.nonzero(doubtful)
    entry = old.near[row, rank]
    apart = ((x[row] - book[entry]) ** 2).sum(axis=1)
    lower[row, rank] = _below(apart)
    np.minimum.at(best, row, apart)
    nearest = apart == best[row]
    own = ((x - book[old.code]) ** 2).sum(axis=1) == best
    code = np.where(own, code, len(book))
    np.minimum.at(code, row[nearest], entry[nearest])
    needed = np.where(doubtful.any(axis=1), doubtful.shape[1] - doubtful[:, ::-1].argmax(axis=1), 0)
    order = lower.argsort(axis=1)
    places = Places(code, np.take_along_axis(old.near, order, 1), np.take_along_axis(lower, order, 1), outer).narrowed(width)
    if open_.any():
        again, best[open_] = measure_all(x[open_], book, width)
        for name in ("code", "near", "lower", "outer"):
            getattr(places, name)[open_] = getattr(again, name)
        needed[open_] = len(book)
    return places, best, needed


def next_width(width: int, needed: np.ndarray) -> int:
    """How many entries to remember, from the parts that had to look at up to each number of ``REMEMBERED``, at more, and at all."""
    settled, total = needed[:-1].sum(), needed.sum()
    if needed[-1] > OPEN * total:
        return min((w for w in REMEMBERED if w > width), default=REMEMBERED[-1])
    enough = np.flatnonzero(np.cumsum(needed[:-1]) >= SETTLED * settled)
    return REMEMBERED[min(enough[0], len(REMEMBERED) - 1)] if total else width


def first_codebooks(points: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; of several vectors with one id the least counts."""
    ids = points.select("row.vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(entries).collect()
    if not ids:
        return np.zeros((parts, 0, 0))
    wanted = points.where(F.col("row.vec_id") <= ids[-1].vec_id).groupBy("row.vec_id").agg(F.min("vector").alias("vector"))
    rows = np.array([r.vector for r in wanted.orderBy("vec_id").collect()], np.float64)
    return np.stack(np.split(rows, parts, axis=1))


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, size: int = 64, id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """(``vec_id``, the ``keep`` columns, ``code``, ``error``) of every vector, and the codebooks as whole numbers.

    Components count as ``floor(1024 * x)`` (beyond 2,048 as 2,048).  Null vectors,
    those of another length than ``size`` and those that hold a null, NaN or
    infinite component are left out.  A vector is cut into ``parts`` equal parts;
    each part's codebook begins with that part of the ``entries`` smallest ids, or
    of all if there are fewer.  In each round every part takes its nearest entry,
    the first of equals, and each entry that is taken moves to the mean of its
    parts, rounded down.  ``code`` lists the entry of each part; ``error`` adds up
    their squared distances.  A null ``vec_id`` is coded but begins no codebook;
    repeated rows count as often as they stand there.  If no vector has an id,
    nothing is returned.
    """
    chosen = F.struct(F.col(id_column).cast("long").alias("vec_id"), *keep).alias("row")
    kept = vectors.select(chosen, F.col(vector_column).alias("vector")).where(is_whole(F.col("vector"), size))
    row = StructField("row", kept.schema["row"].dataType)  # null in rows of sums
    row_type = to_arrow_type(row.dataType)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), as_lists(as_integers(batch.column(1)), pa.int32())], ["row", "vector"])

    state = materialize(kept.mapInArrow(change, StructType([row, StructField("vector", ArrayType(IntegerType()))])), "whole-vectors")
    books = first_codebooks(state, parts, entries)
    n, part_size, width, moved = books.shape[1], size // parts, AT_FIRST, None
    lists = [("code", ShortType()), ("near", ShortType()), ("lower", FloatType()), ("outer", FloatType())]
    schema = StructType([row, StructField("vector", ArrayType(IntegerType())), *(StructField(name, ArrayType(kind)) for name, kind in lists), StructField("error", LongType()), StructField("cell", IntegerType()), StructField("sums", ArrayType(LongType()))])
    if not n:
        return state.limit(0).select("row.*", F.lit(None).cast("array<short>").alias("code"), F.lit(None).cast("long").alias("error")), books.astype(np.int64)

    for turn in range(rounds + 1):

        def take(batches: Iterator[pa.RecordBatch], books=books, moved=moved, width=width) -> Iterator[pa.RecordBatch]:
            sums, needed = np.zeros((parts * n, part_size + 1), np.int64), np.zeros(len(REMEMBERED) + 2, np.int64)
            kinds = [pa.int16(), pa.int16(), pa.float32(), pa.float32()]
            for whole in batches:
                for at in range(0, len(whole), _AT_ONCE):
                    batch = whole.slice(at, _AT_ONCE)
                    x = from_lists(batch.column(1), size).astype(np.float64)
                    old = None if moved is None else [from_lists(c, c.value_lengths()[0].as_py()) for c in batch.columns[2:6]]
                    found, error = [], np.zeros(len(x))
                    for p in range(parts):
                        own = x[:, p * part_size : (p + 1) * part_size]
                        if old is None:
                            places, apart = measure_all(own, books[p], width)
                        else:
                            b = old[1].shape[1] // parts
                            before = Places(old[0][:, p].astype(np.int64), old[1][:, p * b : (p + 1) * b].astype(np.int64), old[2][:, p * b : (p + 1) * b], old[3][:, p])
                            places, apart, looked = follow(own, books[p], moved[p], before, width)
                            rank = np.where(looked == n, len(REMEMBERED) + 1, np.searchsorted(REMEMBERED, looked))
                            needed += np.bincount(rank, minlength=len(needed))
                        error += apart
                        found.append(places)
                        for i, column in enumerate([*own.T, None]):
                            sums[p * n : (p + 1) * n, i] += np.bincount(places.code, column, minlength=n).astype(np.int64)
                    joined = [np.hstack([getattr(f, name).reshape(len(x), -1) for f in found]) for name, _ in lists]
                    columns = [batch.column(0), batch.column(1), *(as_lists(j.astype(t.to_pandas_dtype()), t) for j, t in zip(joined, kinds)), pa.array(error.astype(np.int64)), pa.nulls(len(x), pa.int32()), pa.nulls(len(x), pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)
            used = np.flatnonzero(sums[:, -1])
            cells = pa.array(np.append(used, -1).astype(np.int32))  # the last row tells how many entries were looked at
            values = pa.array([*sums[used].tolist(), needed.tolist()], pa.list_(pa.int64()))
            empty = [pa.nulls(len(cells), t) for t in (row_type, pa.list_(pa.int32()), *map(pa.list_, kinds), pa.int64())]
            yield pa.RecordBatch.from_arrays([*empty, cells, values], schema.names)

        state = materialize(state.mapInArrow(take, schema), "coded-vectors")
        if turn == rounds:
            break
        longest = max(part_size + 1, len(REMEMBERED) + 2)
        totals = state.where("cell is not null").groupBy("cell").agg(*(F.sum(F.get("sums", F.lit(i))) for i in range(longest))).collect()
        new = books.copy()
        for cell, *values in totals:
            if cell >= 0:
                new[cell // n, cell % n] = [v // values[part_size] for v in values[:part_size]]
            elif moved is not None:
                width = next_width(width, np.array(values[: len(REMEMBERED) + 2]))
        moved, books = _above(((new - books) ** 2).sum(axis=2)), new
        state = state.where("cell is null")
    return state.where("cell is null").select("row.*", "code", "error"), books.astype(np.int64)
