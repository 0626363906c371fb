import random

import pyspark.sql.functions as F

from barlytics.llm.decontamination import contaminated
from tests.llm.rows import documents, words


def identical(item, text):
    """The most identical words over all local alignments with the best score, by the plain table."""
    best, above = (0, 0), [(0, 0)] * (len(text) + 1)
    for a in item:
        row = [(0, 0)]
        for j, b in enumerate(text, 1):
            step = above[j - 1][0] + (2 if a == b else -1), above[j - 1][1] + (a == b)
            row.append(max(step, (above[j][0] - 1, above[j][1]), (row[-1][0] - 1, row[-1][1]), (0, 0)))
            best = max(best, row[-1])
        above = row
    return best[1]


def test_leaks_match_aligning_every_pair(spark):
    rng = random.Random(9)
    items = [words(rng, n, "abcdefghijklmnop") for n in (8, 15, 20, 37, 59)]
    texts = [words(rng, rng.randint(5, 120), "abcdefghijklmnop") for _ in range(60)]
    for text in texts[:45]:
        item = list(rng.choice(items))
        for _ in range(rng.randint(0, len(item) // 4)):
            at = rng.randrange(len(item))
            item[at : at + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        place = rng.randint(0, len(text))
        text[place:place] = item
    docs = documents(spark, [" ".join(t) for t in texts] + [None, "", "x " * 30_000])
    bench = spark.createDataFrame([(i, ", ".join(t).upper(), 1) for i, t in enumerate(items)] + [(90, None, 1), (91, "too short", 1)], "item_id long, text string, doc_id long")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(docs.union(docs.limit(3)), bench).collect()}
    slow = {(d, i): identical(item, text) / len(item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {k: v for k, v in slow.items() if v >= 0.8}
    assert len(found) > 30
    assert contaminated(docs.limit(0), bench).count() == 0
    assert contaminated(docs, bench.where(F.lit(False))).count() == 0


def test_short_items_match_word_for_word(spark):
    items = ["who wrote the old blue book", "what is seven times nine", "name three seas", "too short", "how many moons has the red planet now"]
    texts = ["Q: Who wrote the old, blue book? A.", "who wrote the new blue book", "what is seven times nine what is seven times nine", "they name three seas", "too short", "name seas three", "how many moons has the big planet now"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.score) for r in contaminated(documents(spark, texts), bench).collect()}
    assert found == {(0, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0), (6, 4, 0.875)}


def test_no_task_needs_two_python_workers(spark, capsys):
    item = " ".join(f"word{i}" for i in range(20))
    found = contaminated(documents(spark, [item, "nothing of it"]), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(0, 7)]
    found.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan
