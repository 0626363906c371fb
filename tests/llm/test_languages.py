import random

from barlytics.llm.languages import identify
from tests.llm.rows import documents, words

_rng = random.Random(22)
WORDS = {"aa": words(_rng, 300, "abcdefgh"), "bb": words(_rng, 300, "abcdefgh"), "cc": words(_rng, 300, "äöüßabc")}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(15)
    langs = [rng.choice(["aa"] * 8 + ["bb", "cc"]) for _ in range(600)]
    texts = [" ".join(rng.choices(WORDS[lang], k=rng.randint(20, 900))) for lang in langs]
    labelled = spark.createDataFrame([*zip(texts[:400], langs[:400]), ("x", None), (None, "aa"), *[(texts[0], langs[0])] * 300], "text string, lang string")
    rows = {r.doc_id: r for r in identify(documents(spark, [*texts, None, "", "12 !?", "x" * 300_000]), labelled).collect()}
    assert len(rows) == 604
    assert sum(rows[i].lang_pred == langs[i] for i in range(400, 600)) >= 196
    assert [(rows[i].lang_pred, rows[i].score) for i in (600, 601, 602)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[603].lang_pred in WORDS


def test_nothing_to_learn_and_empty_table(spark):
    docs = documents(spark, ["some text"])
    labelled = spark.createDataFrame([("a", "aa")], "text string, lang string")
    assert [r.lang_pred for r in identify(docs, labelled.limit(0)).collect()] == ["und"]
    assert [r.lang_pred for r in identify(docs, labelled).collect()] == ["aa"]
    assert identify(docs.limit(0), labelled).count() == 0


def test_samples_come_from_anywhere_in_a_text(spark):
    rng = random.Random(16)
    head = " ".join(rng.choices(WORDS["cc"], k=600))  # every text begins with the same long notice
    langs = [rng.choice(["aa", "bb"]) for _ in range(300)]
    bodies = [" ".join(rng.choices(WORDS[lang], k=900)) for lang in langs]
    labelled = spark.createDataFrame([(head + " " + b, lang) for b, lang in zip(bodies[:200], langs)], "text string, lang string")
    rows = {r.doc_id: r.lang_pred for r in identify(documents(spark, bodies[200:]), labelled).collect()}
    assert sum(rows[i] == lang for i, lang in enumerate(langs[200:])) >= 98
