import numpy as np
import pyspark.sql.functions as F

from barlytics.llm import neighbours
from barlytics.llm.neighbours import nearest


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1.0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, near double")


def brute_force(x, queries, k=20):
    near = x.astype(np.float32).astype(float) @ x.astype(np.float32).astype(float).T
    return {q: sorted((-near[q, i], i) for i in range(len(x)) if i != q)[:k] for q in queries}


def test_recall_with_lengths_and_copies(spark):
    rng = np.random.default_rng(19)
    x = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 1.5, (3000, 1))
    x[1000:1400] = x[7]
    found = {}
    for r in nearest(table(spark, x), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    expected = brute_force(x, range(0, 3000, 20))
    assert set(found) == set(expected) and all(len(f) == 20 and f == sorted(f) for f in found.values())
    hits = [len({i for _, i in found[q]} & {i for _, i in expected[q]}) / 20 for q in expected]
    assert np.mean(hits) >= 0.95
    near = {(q, i): s for q, rows in expected.items() for s, i in rows}
    assert all(abs(s - near[q, i]) < 1e-9 for q, rows in found.items() for s, i in rows if (q, i) in near)


def test_few_and_odd_vectors(spark):
    vectors = [[1, 0], None, [0, 0], [1, None], [float("nan"), 1], [float("inf"), 1], [0.5, 0.5], [1, 0], [-1, 0]]
    rows = nearest(table(spark, vectors), F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in rows if r.query_id in (0, 8)] == [(0, 7, 1.0), (0, 6, 0.5), (0, 8, -1.0), (8, 6, -0.5), (8, 0, -1.0), (8, 7, -1.0)]
    assert {r.query_id for r in rows} == {0, 6, 7, 8}
    for few in (vectors[:1], vectors[1:6]):
        assert nearest(table(spark, few), F.lit(True)).count() == 0
    assert nearest(table(spark, vectors).limit(0), F.lit(True)).count() == 0


def test_search_widens_until_it_finds_enough(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "REMEMBERED", 25)
    monkeypatch.setattr(neighbours, "FOLLOWED", 10)
    x = np.random.default_rng(20).normal(size=(4000, 48))
    found = {}
    for r in nearest(table(spark, x), F.col("vec_id") % 40 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    expected = brute_force(x, range(0, 4000, 40))
    assert np.mean([len(found[q] & {i for _, i in expected[q]}) / 20 for q in expected]) >= 0.9


def test_a_few_very_long_vectors_hide_no_neighbours(spark):
    x = np.random.default_rng(21).normal(size=(1500, 32))
    x[:3] *= 1e4
    found = {}
    for r in nearest(table(spark, x), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    expected = brute_force(x, range(0, 1500, 20))
    assert np.mean([len(found[q] & {i for _, i in expected[q]}) / 20 for q in expected]) >= 0.99
