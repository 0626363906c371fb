import random

import corpus_pipeline
from corpus_pipeline import drop_test_items, keep_good, keep_one_of_each
from tests.llm.rows import words


def test_stages_on_a_small_folder(spark, tmp_path):
    rng = random.Random(13)
    clean = [" ".join(words(rng, 60)) for _ in range(120)]
    item = " ".join(words(rng, 20, "qrstuvw"))
    loud = [" ".join(w.upper() + "!!" for w in words(rng, 60)) for _ in range(60)]
    texts = [*clean, *loud, *clean[:9], f"{clean[0]} {item} {clean[5]}", None, ""]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.union(docs.limit(2)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(180)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, folder = spark.read.parquet(str(tmp_path / "documents.parquet")), str(tmp_path)
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    good = ids(keep_good(spark, docs, folder))
    assert set(range(120)) <= set(good) and not set(range(120, 180)) & set(good)
    assert ids(keep_one_of_each(spark, docs, folder)) == [*range(180), 189, 190]
    assert set(range(192)) - set(ids(drop_test_items(spark, docs, folder))) == {189}
    result = corpus_pipeline.run(spark, folder)
    assert set(range(120)) >= {r.doc_id for r in result.collect()} - {189, 190, 191} and result.count() > 100
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name
