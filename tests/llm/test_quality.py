import random

import numpy as np
import pyarrow as pa

from barlytics.llm.quality import FEATURES, rising_curve, score_quality, text_statistics
from tests.llm.rows import documents, words


def test_statistics_of_odd_texts():
    rows = dict(zip(["plain", "null", "empty", "loud"], text_statistics(pa.array(["ab cde ab\nx\nx", None, "", "AB!! é"]))))
    plain = dict(zip(FEATURES, rows["plain"]))
    assert plain["new_words"] == 3 / 5 and plain["commonest_word"] == 2 / 5 and plain["new_lines"] == 2 / 3
    assert not rows["null"].any() and not rows["empty"].any()
    assert dict(zip(FEATURES, rows["loud"]))["upper"] == 2 / 7


def test_rising_curve_merges_falling_neighbours():
    steps, chances = rising_curve([(0.0, 10, 1), (0.1, 10, 5), (0.2, 10, 3), (0.3, 10, 9)])
    assert chances.tolist() == [0.1, 0.4, 0.9] and np.allclose(steps, [0.0, 0.15, 0.3])


def test_held_out_accuracy(spark):
    rng = random.Random(10)
    good = [i % 3 != 0 for i in range(900)]
    texts = [" ".join(w if g else w.upper() + "!!" for w in words(rng, rng.randint(20, 80))) for g in good]
    docs = documents(spark, [*texts, None, "", "x" * 100_000])
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i % 4], "doc_id long, label int").union(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int"))
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == g for i, g in enumerate(good) if i % 4 == 0]) > 0.97
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {1.0}
    assert score_quality(docs.limit(0), labels).count() == 0
