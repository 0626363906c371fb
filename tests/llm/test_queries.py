"""The corpus queries over small stored tables: their columns, and which rows they may learn from."""

import hashlib
import random
import zlib

import pytest

from barlytics.llm import queries
from tests.llm.rows import words

WORDS = {lang: words(random.Random(lang), 150, letters) for lang, letters in (("north", "abcdefghijk"), ("south", "pqrstuvwxyz"))}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of two invented languages; label and language are wrong wherever a row must not be learned from."""
    rng, path = random.Random(41), tmp_path_factory.mktemp("tables")
    rows, labels, truth = [], [], {}
    for i in range(900):
        lang, good = rng.choice(["north", "south"]), rng.random() < 0.6
        text = " ".join(w if good else w.upper() + "!!" for w in rng.choices(WORDS[lang], k=rng.randint(30, 60)))
        truth[i] = (lang, good)
        crc = zlib.crc32(str(i).encode())
        other = {"north": "south", "south": "north"}[lang]
        rows.append((i, text, other if crc % 3 == 1 else lang, "s", len(text)))
        labels.append((i, int(good != (crc % 4 == 2)), 0))
    rows += [(900, None, None, None, None), (901, "é a@b.cd 4111111111111111 +1 (212) 555-0147", None, None, 0)]  # made-up data
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = [(i, [rng.gauss(0, 0.1) for _ in range(64)], i % 3 or None) for i in range(300)]
    spark.createDataFrame([*vectors, (300, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return str(path), truth


def test_languages_are_not_learned_from_held_out_rows(spark, folder):
    path, truth = folder
    rows = {r.doc_id: r for r in queries.document_languages(spark, path).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in rows.items())
    held_out = [i for i in truth if rows[i].held_out]
    assert sum(rows[i].lang_pred == truth[i][0] for i in held_out) > 0.98 * len(held_out)
    assert rows[900].lang_pred == "und"


def test_quality_is_not_learned_from_held_out_rows(spark, folder):
    path, truth = folder
    rows = {r.doc_id: r for r in queries.document_quality(spark, path).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for i, r in rows.items())
    held_out = [i for i in truth if rows[i].held_out]
    assert sum(rows[i].predicted == truth[i][1] for i in held_out) > 0.98 * len(held_out)


def test_personal_data_columns(spark, folder):
    rows = {r.doc_id: r for r in queries.personal_data(spark, folder[0]).where("doc_id >= 900").collect()}
    assert rows[900][1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    spans = "email:2:8,card:9:25,phone:26:43"
    assert rows[901][1:] == (1, 0, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_embedding_columns(spark, folder):
    clusters, codes = (f(spark, folder[0]).collect() for f in (queries.embedding_clusters, queries.embedding_codes))
    assert len(clusters) == len(codes) == 300
    for r in clusters:
        own = [c.distance for c in clusters if c.cluster == r.cluster]
        assert r.cluster_inertia == sum(own) and r.inertia == sum(c.distance for c in clusters)
    for r in codes:
        assert len(bytes.fromhex(r.code)) == 4 and r.code == r.code.lower()
        assert r.label_error == sum(c.error for c in codes if (c.vec_id % 3) == (r.vec_id % 3))
    assert len({r.centroid_sha256 for r in clusters}) == len({r.cluster for r in clusters})
