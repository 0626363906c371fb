import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barlytics.llm import likelihood
from barlytics.llm.likelihood import TOKENS, count_places, fit, frequent_words, masked_places, score_likelihood
from tests.llm.rows import documents, words


def test_counts_cover_every_word(spark):
    rng = random.Random(16)
    texts = [" ".join(words(rng, rng.randint(0, 50), "ab")) for _ in range(200)] + [None, ""]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    known = frequent_words(frame)
    counts = count_places(frame, known)
    slow = Counter(masked_places(pa.array(texts, pa.string()), known)[0].tolist())
    assert counts.sum() == sum(len((t or "").split()) for t in texts)
    assert {i: n for i, n in enumerate(counts.ravel().tolist()) if n} == slow


def test_network_gives_probabilities_close_to_the_counts():
    rng = np.random.default_rng(17)
    counts = np.zeros((TOKENS**2, TOKENS), np.int64)
    for before in range(1, 5):
        for after in range(1, 5):
            counts[before * TOKENS + after, [before, 10 + after]] = rng.integers(400, 600, 2)
    log_p = fit(counts)
    assert np.allclose(np.exp(log_p).sum(axis=1), 1, atol=1e-4)
    seen = counts.any(axis=1)
    share = counts[seen] / counts[seen].sum(axis=1, keepdims=True)
    assert np.abs(np.exp(log_p[seen]) - share).max() < 0.1


def test_shuffled_words_are_less_likely(spark):
    rng = random.Random(18)
    order = ["one", "two", "three", "four", "five", "six"]
    texts = [" ".join(order * rng.randint(2, 20)) for _ in range(300)]
    shuffled = order * 5
    rng.shuffle(shuffled)
    rows = {r.doc_id: r for r in score_likelihood(documents(spark, [*texts, " ".join(shuffled), None, "", "?!", "x" * 200_000])).collect()}
    assert rows[300].mean_log_prob < rows[0].mean_log_prob - 1
    assert [(rows[i].n_tokens, rows[i].log_prob, rows[i].mean_log_prob) for i in (301, 302, 303)] == [(0, 0.0, None)] * 3
    assert rows[304].n_tokens == 1
    assert score_likelihood(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("common", [likelihood.COMMON, 0.003, 1.0])
def test_words_of_a_class_differ_by_their_counts(spark, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON", common)
    frequent = [f"w{i}" for i in range(TOKENS)]  # more than have a token of their own
    texts = [" ".join(frequent * 20), *["w1 seldomxy w2"] * 8, "w1 oncexy w2", "w1 oncexy seldomxy"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in score_likelihood(docs.union(docs.where("doc_id = 9"))).collect()}
    assert np.isclose(rows[1].log_prob - rows[9].log_prob, np.log(9 / 3), atol=1e-4)
    assert np.isclose(rows[9].mean_log_prob * 3, rows[9].log_prob)
