import random
import re
from collections import defaultdict

import pytest

from barlytics.llm.mixing import mix_sources, repeat_documents
from tests.llm.rows import documents, words


def slow_targets(sizes, share, most):
    """Give out by weight, cap, and give out again what the capped ones leave, until none is over."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(5)
    sources = [rng.choice(["big"] * 5 + ["b", "É", "z", None, "empty"]) for _ in range(4000)]
    texts = [None if s == "empty" else " ".join(words(rng, rng.randint(0, 40))) for s in sources]
    rows = mix_sources(documents(spark, texts, sources)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(4000))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert r.taken == r.copies * r["size"] <= 2 * r["size"]
        sizes[sources[r.doc_id]] += r["size"]
        taken[sources[r.doc_id]] += r.taken
    expected = slow_targets(sizes, 1.5, 2.0)
    for r in rows:
        s = sources[r.doc_id]
        assert r.source_size == sizes[s]
        assert r.target == pytest.approx(expected[s])
        assert abs(taken[s] - expected[s]) <= 20


def test_reruns_agree_and_empty_table(spark):
    docs = documents(spark, ["a b", "c", "d e f", None] * 30, ["x", "y", "x", "y"] * 30)
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(docs.limit(0)).count() == 0
    assert {r.taken for r in mix_sources(docs.where("text is null")).collect()} == {0}


def test_repeated_rows_match_the_copies(spark):
    rng = random.Random(12)
    docs = documents(spark, [None, *(" ".join(words(rng, rng.randint(0, 9))) for _ in range(400))], [rng.choice(["a", "b", None]) for _ in range(401)])
    found = repeat_documents(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()} == {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.copies}
