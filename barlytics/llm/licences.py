"""Licence scans by a positional index of rare licence words.

Of every licence text the words that are rarest in the corpus are looked up in
each document.  A hit at some place says where the licence text would start;
the other words are then checked at their places from there.  With a text that
may differ in some words, one more rare word is looked up than can differ, so
no match is missed.  All of it is column expressions, and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence text, the share of its words that must stand in place, and a phrase in it that must be whole."""

    label: str
    text: str
    share: float = 1.0
    key_phrase: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def needed(self) -> int:
        return -int(-self.share * len(self.words) // 1)

    @property
    def key_places(self) -> list[int]:
        key = self.key_phrase.split()
        return next((list(range(i, i + len(key))) for i in range(len(self.words)) if self.words[i : i + len(key)] == key), [])


#: Phrases that name a licence.
PHRASES = [
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
]
#: Opening words of the licences' own texts and notices.
NOTICES = [
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", 0.8, "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 0.8, "source and binary forms"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", 0.8, "creative commons attribution"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", 0.8, "gnu general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 0.8, "free of charge"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", 0.8, "mozilla public license"),
]


def _word_list(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, vocabulary: list[str], text_column: str = "text") -> dict[str, int]:
    """In how many documents each word of the vocabulary occurs."""
    words = F.array_intersect(_word_list(F.col(text_column)), F.array(*map(F.lit, vocabulary)))
    return {r["word"]: r["count"] for r in docs.select(F.explode(words).alias("word")).groupBy("word").count().collect()}


def _starts(template: Template, places: dict[str, int]) -> Column:
    """The word numbers at which a template stands in ``words``, each once, from the hits of its rarest words in ``hits``."""
    words = template.words
    rarest = sorted(range(len(words)), key=lambda i: (places.get(words[i], 0), i))[: len(words) - template.needed + 1]
    at = lambda start, i: F.coalesce(F.get("words", start + i) == words[i], F.lit(False))
    from_word = lambda i: F.transform(F.filter("hits", lambda hit: F.get("words", hit) == words[i]), lambda hit: hit - i)
    in_place = lambda start: reduce(Column.__add__, (at(start, i).cast("int") for i in range(len(words)))) >= template.needed
    key = lambda start: reduce(Column.__and__, (at(start, i) for i in template.key_places), F.lit(True))
    return F.filter(F.array_distinct(F.concat(*map(from_word, rarest))), lambda start: key(start) & in_place(start))


def scan_licences(docs: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``phrase_starts`` (word numbers), ``phrase_labels``, ``labels`` (both sorted) and ``score`` of every document.

    ``score`` is 1 where a phrase stands, else the share of words that the best
    notice asks for at least, else 0.  Null and empty texts have no words and no
    labels; repeated rows are scanned once each.  Other columns are ignored.
    """
    templates = [*phrases, *notices]
    places = document_frequencies(docs, sorted({w for t in templates for w in t.words}), text_column)
    rare = sorted({t.words[i] for t in templates for i in sorted(range(len(t.words)), key=lambda i: (places.get(t.words[i], 0), i))[: len(t.words) - t.needed + 1]})
    found = docs.select(F.col(id_column).alias("doc_id"), _word_list(F.col(text_column)).alias("words"))
    found = found.withColumn("hits", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), i))))
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), *(_starts(t, places).alias(f"found_{k}") for k, t in enumerate(templates)))
    named = lambda some: F.array_sort(F.array_distinct(F.array_compact(F.array(*(F.when(F.size(f"found_{k}") > 0, t.label) for k, t in enumerate(templates) if t in some)))))
    shares = [F.when(F.size(f"found_{k}") > 0, t.share).otherwise(0.0) for k, t in enumerate(templates)]
    return found.select("doc_id", "n_words", F.array_sort(F.concat(*(F.col(f"found_{k}") for k in range(len(phrases))))).alias("phrase_starts"), named(phrases).alias("phrase_labels"), named(templates).alias("labels"), F.greatest(*shares, F.lit(0.0)).alias("score"))
