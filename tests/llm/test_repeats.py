import hashlib
import random

import pyspark.sql.functions as F

from barlytics.llm.repeats import remove_repeats
from tests.llm.rows import documents, words


def slow_removal(texts, window):
    seen, out = set(), []
    for text in texts:
        found, gone = (text or "").encode().split(), set()
        for i in range(len(found) - window + 1):
            piece = tuple(found[i : i + window])
            if piece in seen:
                gone |= set(range(i, i + window))
            seen.add(piece)
        kept = b" ".join(w for i, w in enumerate(found) if i not in gone)
        out.append((len(found), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def test_removed_words_match_looking_at_every_window(spark):
    rng = random.Random(20)
    passages = [words(rng, rng.randint(15, 70)) for _ in range(12)]
    texts = [None, "", "one", "a " * 200, "a b " * 100, "A b " * 100, " ".join(passages[0]), "x" * 100_000]
    for _ in range(150):
        text = []
        for _ in range(rng.randint(1, 4)):
            text += [*words(rng, rng.randint(0, 30)), *rng.choice(passages)[rng.randint(0, 9) :]]
        texts.append(rng.choice(["  ", "\n", " "]).join(text))
    texts += texts[5:40]
    docs = documents(spark, texts)
    for window in (20, 3, 1):
        rows = sorted(remove_repeats(docs.repartition(5), window).collect())
        assert [(r.n_words, r.n_removed, r.kept_sha256) for r in rows] == slow_removal(texts, window)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = " ".join(words(random.Random(21), 40))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text + " more")], "doc_id long, text string")
    rows = remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [(0, 40, 0), (5, 40, 0), (5, 40, 0), (9, 41, 40)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_passages_that_span_many_batches(spark):
    rng = random.Random(22)
    passages = [words(rng, 45) for _ in range(3)]
    texts = [" ".join([*words(rng, rng.randint(0, 12)), *rng.choice(passages)[rng.randint(0, 9) :], *words(rng, rng.randint(0, 12))]) for _ in range(60)]
    docs = documents(spark, [*texts, "a " * 90, "b " + "a " * 70])
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "3")
    try:
        rows = sorted(remove_repeats(docs.union(docs.where("doc_id % 7 = 0"))).distinct().collect())
    finally:
        spark.conf.set(batch, before)
    assert [(r.n_words, r.n_removed, r.kept_sha256) for r in rows] == slow_removal([*texts, "a " * 90, "b " + "a " * 70], 20)


def test_repeated_windows_are_not_shuffled_one_by_one(spark, monkeypatch):
    passage = words(random.Random(23), 400)
    docs = documents(spark, [" ".join([str(i), *passage]) for i in range(20)])
    dealt, by_range = [], type(docs).repartitionByRange

    def repartition(df, *columns):
        dealt.append(df)
        return by_range(df, *columns)

    monkeypatch.setattr(type(docs), "repartitionByRange", repartition)
    assert remove_repeats(docs).agg(F.sum("n_removed")).first()[0] == 19 * 400
    size = sum(df.agg(F.sum(F.octet_length(name))).first()[0] for df in dealt for name, kind in df.dtypes if kind == "binary")
    assert 0 < size < 8 * docs.agg(F.sum(F.octet_length("text"))).first()[0]
