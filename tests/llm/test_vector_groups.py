"""Clusters and codes of vectors against plain versions that compare everything with everything."""

import hashlib

import numpy as np
import pytest

from barlytics.llm.centroids import cluster_vectors, nearest_centroids, transform
from barlytics.llm.codebooks import compress_vectors, next_width

ODD = [None, [], [1.0], [None] * 64, [float("nan")] * 64, [0.5] * 63 + [float("inf")]]


def table(spark, vectors, ids=None):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 9, "x") for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int, code string")


def integers(x):
    return np.floor(x.astype(np.float32).astype(float) * 1024).astype(np.int64)


def settle(x, centres, rounds):
    """Plain rounds of nearest centre (the first of equals) and mean rounded down."""
    centres = centres.copy()
    for turn in range(rounds + 1):
        apart = ((x[:, None] - centres) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if turn < rounds:
            for c in np.unique(own):
                centres[c] = x[own == c].sum(axis=0) // (own == c).sum()
    return own, apart.min(axis=1), centres


def some_vectors(seed, n=900):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 64)) * 0.1 + rng.normal(size=(12, 64))[rng.integers(0, 12, n)] * 0.1
    x[100:300] = x[100]  # many copies of one vector
    x[300:340, :16] = x[300, :16]
    x[340:360] = np.round(x[340:360], 1)
    return x


def test_transform_keeps_distances_and_search_keeps_ties():
    x = integers(some_vectors(1, 400))
    centres = np.vstack([x[:5], x[2:3], x[:1] + 1])
    own, near = nearest_centroids(transform(x), transform(centres))
    apart = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (own == apart.argmin(axis=1)).all() and (near == apart.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    x = some_vectors(2)
    ids = [i * 7 for i in range(len(x))]
    assigned, centroids = cluster_vectors(table(spark, [*x, *ODD], [*ids, *range(1, 7)]))
    first = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:8]
    own, near, centres = settle(integers(x), integers(x)[first], 10)
    assert {(r.vec_id, r.cluster, r.distance) for r in assigned.collect()} == set(zip(ids, own.tolist(), near.tolist()))
    assert (centroids == centres).all()


def test_clusters_of_few_and_repeated_rows(spark):
    rows = [[0.5] * 64, [0.5] * 64, [-0.25] * 64]
    assigned, centroids = cluster_vectors(table(spark, rows, [4, 4, None]), size=64)
    assert sorted((r.vec_id or 0, r.distance) for r in assigned.collect()) == [(0, 0), (4, 0), (4, 0)]
    assert len(centroids) == 3
    assert cluster_vectors(table(spark, ODD))[0].count() == 0
    assert cluster_vectors(table(spark, rows).limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(table(spark, rows), size=48)[0].count()


@pytest.mark.parametrize("entries", [256, 40])
def test_codes_equal_plain_rounds(spark, entries):
    x = some_vectors(3)
    coded, books = compress_vectors(table(spark, [*x, *ODD]), entries=entries, keep=("cluster",))
    q = integers(x)
    parts = [settle(q[:, p * 16 : p * 16 + 16], q[:entries, p * 16 : p * 16 + 16], 4) for p in range(4)]
    expected = [(i, 9, [int(p[0][i]) for p in parts], int(sum(p[1][i] for p in parts))) for i in range(len(x))]
    assert sorted(tuple(r) for r in coded.collect()) == expected
    assert (books == np.stack([p[2] for p in parts])).all()


def test_codes_of_few_and_repeated_rows(spark):
    rows = [[0.5] * 64, [0.5] * 64, [-0.25] * 64, [0.5] * 64]
    coded, books = compress_vectors(table(spark, rows, [4, 4, 5, None]))
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [(0, [0] * 4, 0), (4, [0] * 4, 0), (4, [0] * 4, 0), (5, [1] * 4, 0)]
    assert books.shape == (4, 2, 16)
    for none in (table(spark, ODD), table(spark, rows).limit(0)):
        assert compress_vectors(none)[0].count() == 0


def test_remembered_entries_follow_need():
    assert next_width(16, np.array([90, 9, 1, 0, 0, 0, 0])) == 8
    assert next_width(16, np.array([10, 10, 10, 0, 0, 0, 70])) == 32
    assert next_width(64, np.array([0, 0, 0, 0, 0, 0, 70])) == 64
