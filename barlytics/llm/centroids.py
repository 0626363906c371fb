"""Clusters of vectors around centroids, compared from coarse to fine.

The Walsh-Hadamard transform turns vectors of whole numbers into as many whole
coefficients without changing which of them are near: squared distances grow by
the vectors' length and nothing is rounded.  The first coefficients tell most
about a vector's coarse shape, so summing squared differences in their order
soon shows most centroids to be worse than one whose distance is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from barlytics.llm.vectors import as_integers, as_lists, from_lists, is_whole
from barlytics.sources.workspace import materialize

#: Coefficients after which centroids that are already too far are given up.
STEPS = (8, 16, 32)
_PAIRS_AT_ONCE = 1 << 17


def walsh_matrix(size: int) -> np.ndarray:
    """Rows of 1 and -1 that are at right angles to each other, those with the fewest changes of sign first."""
    if size < 1 or size & (size - 1):
        raise ValueError(f"the length of the vectors must be a power of two, not {size}")
    rows = np.ones((1, 1))
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1))]


def transform(x: np.ndarray) -> np.ndarray:
    """The coefficients of each row, exact for whole numbers."""
    return np.rint(x.astype(np.float64) @ walsh_matrix(x.shape[1]).T).astype(np.int64)


def restore(coefficients: np.ndarray) -> np.ndarray:
    """The rows whose coefficients these are, also for sums beyond 64 bits."""
    size = coefficients.shape[1]
    return coefficients.astype(object) @ walsh_matrix(size).astype(int).astype(object) // size


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of coefficients its nearest centroid (the first of equals) and the squared distance of the two vectors."""
    size, at_once = points.shape[1], max(1, _PAIRS_AT_ONCE // len(centroids))
    found = [_nearest(points[i : i + at_once], centroids) for i in range(0, len(points), at_once)]
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]) // size) if found else (np.zeros(0, np.int64),) * 2


def _nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = points.shape[1]
    cuts = [0, *(s for s in STEPS if s < size), size]
    apart = lambda row, centroid, a, b: ((points[row, a:b] - centroids[centroid, a:b]) ** 2).sum(axis=1)
    n, k = len(points), len(centroids)
    row, centroid = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    sums = apart(row, centroid, 0, cuts[1])
    guess = sums.reshape(n, k).argmin(axis=1)
    known = apart(np.arange(n), guess, 0, size)  # the nearest centroid is no further away than this one
    for a, b in zip(cuts[1:], cuts[2:]):
        left = sums <= known[row]
        row, centroid, sums = row[left], centroid[left], sums[left]
        sums = sums + apart(row, centroid, a, b)
    first = np.searchsorted(row, np.arange(n))
    best = np.minimum.reduceat(sums, first)
    at = np.flatnonzero(sums == best[row])
    return centroid[at[np.searchsorted(row[at], np.arange(n))]], best


def _sums(points: DataFrame, centroids: np.ndarray) -> list[tuple[int, list[int]]]:
    """For each centroid with vectors, their number and the sums of their coefficients."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            x = from_lists(batch.column(0), size).astype(np.int64)
            cluster, _ = nearest_centroids(x, centroids)
            for c in np.unique(cluster):
                own = x[cluster == c]
                total[c] += np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = points.select("coefficients").mapInArrow(add_up, "cell int, value long")
    total = np.zeros(k * (size + 1), object)
    for cell, value in cells.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        total[cell] = int(value)
    return total.reshape(k, size + 1)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(``vec_id``, ``cluster``, ``distance``) of every vector, and the final centroids as whole numbers.

    Components count as ``floor(1024 * x)`` (beyond 2,048 as 2,048).  Null vectors,
    those of another length than ``size`` (a power of two) and those that hold a
    null, NaN or infinite component are left out.  The first centroids are the
    ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or all if there
    are fewer; a null ``vec_id`` comes last.  In each round every vector joins its
    nearest centroid, the one with the smaller number if two are as near, and each
    centroid that has vectors moves to their mean, rounded down.  ``distance`` is
    squared.  Repeated rows count as often as they stand there; other columns are
    ignored.  Without vectors there are no centroids.
    """
    kept = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")).where(is_whole(F.col("vector"), size))

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), as_lists(transform(as_integers(batch.column(1))), pa.int32())], ["vec_id", "coefficients"])

    points = materialize(kept.mapInArrow(change, "vec_id long, coefficients array<int>"), "vector-coefficients")
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(chance.asc_nulls_last(), "coefficients").limit(k).select("coefficients").collect()
    centroids = np.array([r.coefficients for r in first], np.int64).reshape(len(first), size)
    for _ in range(rounds if first else 0):
        total = _sums(points, centroids)
        filled = np.flatnonzero(total[:, -1])
        centroids[filled] = transform((restore(total[filled, :-1]) // total[filled, -1:]).astype(np.int64))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(from_lists(batch.column(1), size).astype(np.int64), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, "vec_id long, cluster int, distance long"), restore(centroids)
