"""The corpus operators over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each query takes ``(spark, tables_dir)`` and covers every row and every whole
text.  Held-out rows are told by a checksum of the document's id.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from barlytics.llm.centroids import cluster_vectors
from barlytics.llm.codebooks import compress_vectors
from barlytics.llm.decontamination import contaminated
from barlytics.llm.languages import identify
from barlytics.llm.licences import scan_licences
from barlytics.llm.likelihood import score_likelihood
from barlytics.llm.mixing import mix_sources
from barlytics.llm.neighbours import nearest
from barlytics.llm.personal import find_personal_data
from barlytics.llm.quality import score_quality
from barlytics.llm.repeats import remove_repeats
from barlytics.llm.simhash import near_duplicates
from barlytics.llm.tokens import read_documents, write_tokens
from barlytics.sources.tables import read_table
from barlytics.sources.workspace import materialize, run_path

#: A document is good when its quality score reaches this.
GOOD = 0.7


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, exactly or with up to a fifth of its words edited."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that each document gives to a mix of 150% of all words, with sources weighted 3, 1, 2 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_shards(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token ids in wavelet-matrix shards; returns each one's place, length and checksum as read back."""
    return encoded_documents(read_table(spark, tables_dir, "documents"), tokenizer_file)


def encoded_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    path = run_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_documents(docs.sparkSession, path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being labelled good, learned from three quarters of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = _fold(4) == 2
    scored = score_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a network trained on all documents foretells each document's words from both sides."""
    return score_likelihood(read_table(spark, tables_dir, "documents"))


def licence_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names, and where."""
    found = scan_licences(read_table(spark, tables_dir, "documents"))
    places = F.col("phrase_starts")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(3) == 1
    found = identify(docs, docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses when passages of 20 words or more stay only where they occur first."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: by rule alone, and with what the words around give away."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, ("email", "ip", "card", "phone")), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, and how close the clusters are."""
    assigned, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    assigned = materialize(assigned, "clusters")
    spread = {r.cluster: r.spread for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}  # a row per centroid
    rows = [(c, spread[c], sum(spread.values()), _sha256(centroids[c])) for c in spread]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in four bytes, with the error of each and of all with the same label."""
    coded, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings"), keep=("label",))
    errors = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "same")
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    found = coded.join(errors, F.col("label").eqNullSafe(F.col("same")))
    return found.select("vec_id", code.alias("code"), "error", "label_error", F.lit(_sha256(codebooks.ravel())).alias("codebooks_sha256"))


def _sha256(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()
