"""Small made-up tables with odd rows: nulls, empty and long texts, repeats, and clashing extra columns."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, source string, lang string, features string, score double, seed long"


def words(rng: random.Random, n: int, letters: str = "abcdefg") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(n)]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """One document per text, with columns whose names operators also use inside."""
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, s, "xx", "f", 0.5, 1) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, DOCS)
