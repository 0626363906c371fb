"""Turn raw documents into a training set: filter, deduplicate, decontaminate, mix and encode.

``run(spark, tables_dir)`` passes the table ``documents`` through ``STAGES``.
Every stage but the last returns documents with their columns; each result is
stored before the next stage reads it, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from barlytics.llm.bitmap import split_by_ids
from barlytics.llm.decontamination import contaminated
from barlytics.llm.mixing import repeat_documents
from barlytics.llm.quality import score_quality
from barlytics.llm.queries import GOOD, encoded_documents
from barlytics.llm.simhash import near_duplicates
from barlytics.sources.tables import read_table
from barlytics.sources.workspace import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; rows without an id stay."""
    dropped = materialize(dropped.select("doc_id").distinct(), "dropped-ids")
    listed, others = split_by_ids(docs, dropped)
    return others.unionByName(listed.join(dropped, "doc_id", "left_anti").select(docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on all labels, rejects."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return _without(docs, score_quality(docs, labels).where(F.col("score") < GOOD))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once if its row repeats."""
    groups = materialize(near_duplicates(docs), "near-duplicates")
    repeated = materialize(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null"), "repeated-ids")
    others = groups.where("doc_id <> component_id")
    once = _without(docs, others.select("doc_id").union(repeated.select("doc_id")))
    return once.unionByName(_without(docs.join(repeated.select("doc_id"), "doc_id", "left_semi"), others).dropDuplicates(["doc_id"]))


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return _without(docs, contaminated(docs, read_table(spark, tables_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat each document as often as the mix of sources takes it, which may be never."""
    return repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents; returns each one's place, length and checksum."""
    return encoded_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_test_items),
    ("source mixing", mix),
    ("token shards", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
