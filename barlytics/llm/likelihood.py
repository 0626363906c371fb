"""Score documents by masked pseudo-likelihood: how well each word is foretold by its neighbours on both sides.

A small network sees the word before and the word after a masked place and
gives a probability to every token.  All that training needs is how often each
token stands between each two others, so Spark counts that over the whole
corpus and the network is fitted to the counts.  Tokens are the most frequent
words, and classes of all others by their last letters.  A word of a class has
the probability of its class there times its share of the class, which comes
from a stored table of all words; so the probabilities of all words add up to 1
at every place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from barlytics.llm.words import ALPHANUMERIC, Words, column_bytes, portions
from barlytics.sources.workspace import materialize

#: Token 0 stands before and after each text; the last CLASSES tokens are word classes.
TOKENS, CLASSES = 128, 32
#: Share of all words from which a word can have a token of its own.
FREQUENT = 1e-3
HIDDEN, STEPS, RATE = 32, 150, 0.05
#: Counts of words with that share of all words go to every task (so 250,000 at most); those of rarer words are joined.
COMMON = 4e-6


def _words(column: pa.Array) -> Words:
    return Words(*column_bytes(column), ALPHANUMERIC, lower=True)


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words, sorted by hash.

    A word with that share of all words has it in some part of the corpus too, so
    only words frequent in a part are counted everywhere.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0):
            hashes, counts = np.unique(_words(batch.column(0)).hashes(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[counts >= FREQUENT * counts.sum()].view(np.int64))], ["word"])

    # A common word is a candidate everywhere, a rare one where a text repeats it.
    often = texts.mapInArrow(candidates, "word long").groupBy("word").count().orderBy(F.desc("count"), "word").limit(1 << 16)
    chosen = texts.sparkSession.sparkContext.broadcast(np.sort(often.toArrow()["word"].to_numpy().view(np.uint64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(chosen.value), np.int64)
        for batch in portions(batches, 0):
            at, found = _look_up(chosen.value, _words(batch.column(0)).hashes())
            totals += np.bincount(at[found], minlength=len(totals))
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(chosen.value[some].view(np.int64)), pa.array(totals[some])], ["word", "n"])

    top = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(TOKENS - CLASSES - 1)
    return np.sort(top.toArrow()["word"].to_numpy().view(np.uint64))


def _look_up(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def count_words(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """``word`` (its hash) and ``n`` of every word that has no token of its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0):
            hashes, counts = np.unique(_words(batch.column(0)).hashes(), return_counts=True)
            others = ~_look_up(known, hashes)[1]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[others].view(np.int64)), pa.array(counts[others])], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def masked_places(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, Words, np.ndarray]:
    """For every word of a batch, the number that stands for (token before, token after, its own token), and its hash."""
    words = _words(column)
    hashes = words.hashes()
    at, found = _look_up(known, hashes)
    ending = words.data[words.end - 1].astype(np.int64) * 31 + np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0)
    token = np.where(found, at + 1, TOKENS - CLASSES + ending % CLASSES)
    before, after = np.zeros_like(token), np.zeros_like(token)
    inside = words.text[1:] == words.text[:-1]
    before[1:], after[:-1] = token[:-1] * inside, token[1:] * inside
    return (before * TOKENS + after) * TOKENS + token, words, hashes


def count_places(texts: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often each token stands in each pair of neighbours: ``TOKENS ** 2`` rows of ``TOKENS`` counts."""
    rows = "neighbours int, counts array<long>"

    def emit(table: np.ndarray) -> pa.RecordBatch:
        some = np.flatnonzero(table.any(axis=1))
        offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * TOKENS)
        return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(table[some].ravel()))], ["neighbours", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TOKENS**3, np.int64)
        for batch in portions(batches, 0):
            np.add.at(table, *np.unique(masked_places(batch.column(0), known)[0], return_counts=True))
        yield emit(table.reshape(-1, TOKENS))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((TOKENS**2, TOKENS), np.int64)
        for batch in batches:
            np.add.at(table, batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, TOKENS))
        yield emit(table)

    summed = texts.mapInArrow(count, rows).repartition("neighbours").mapInArrow(add_up, rows).toArrow().combine_chunks()
    table = np.zeros((TOKENS**2, TOKENS), np.int64)
    if len(summed):
        table[summed["neighbours"].to_numpy()] = summed["counts"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
    return table


def fit(counts: np.ndarray, seed: int = 5) -> np.ndarray:
    """Train the network on the counts; returns its log-probability of each token between each two neighbours."""
    rng = np.random.default_rng(seed)
    seen = np.flatnonzero(counts.any(axis=1))
    wanted = counts[seen] / max(counts.sum(), 1)
    weight, before, after = wanted.sum(axis=1, keepdims=True), seen // TOKENS, seen % TOKENS
    one_before, one_after = np.eye(TOKENS)[before], np.eye(TOKENS)[after]
    params = [rng.normal(0, 0.1, s) for s in ((TOKENS, HIDDEN), (TOKENS, HIDDEN), (HIDDEN, TOKENS))] + [np.log(wanted.sum(axis=0) + 1e-7)]

    def forward(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(params[0][left] + params[1][right])
        logits = hidden @ params[2] + params[3]
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1 if len(seen) else 1):
        hidden, log_p = forward(before, after)
        error = weight * np.exp(log_p) - wanted
        inner = error @ params[2].T * (1 - hidden**2)
        for i, slope in enumerate((one_before.T @ inner, one_after.T @ inner, hidden.T @ error, error.sum(axis=0))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            params[i] -= RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9)
    return forward(*np.divmod(np.arange(TOKENS**2), TOKENS))[1].astype(np.float32)


def score_likelihood(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``log_prob`` (summed over all words) and ``mean_log_prob`` of every document.

    Words are letters and digits, whatever their case.  Texts without words (null
    ones too) have ``log_prob`` 0 and a null mean; repeated rows are scored and
    counted like others.  Other columns are ignored.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    known = frequent_words(texts)
    places = count_places(texts, known)
    log_p, sizes = fit(places), places.sum(axis=0)
    log_p[:, -CLASSES:] -= np.log(np.maximum(sizes[-CLASSES:], 1))  # a word's share of its class is its count divided by this
    counted = materialize(count_words(texts, known), "word-counts")
    is_common = F.col("n") >= COMMON * float(sizes.sum())
    common = counted.where(is_common).toArrow()
    order = np.argsort(common["word"].to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast((log_p.ravel(), common["word"].to_numpy().view(np.uint64)[order], np.log(common["n"].to_numpy()[order])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_p, common, log_n = shared.value
        for batch in portions(batches):
            places, words, hashes = masked_places(batch.column(1), known)
            scores, in_class = log_p[places].astype(np.float64), places % TOKENS >= TOKENS - CLASSES
            at, found = _look_up(common, hashes)
            scores[found] += log_n[at[found]]
            rare = in_class & ~found
            ends = np.concatenate(([0], np.cumsum(np.bincount(words.text[rare], minlength=len(batch))))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(words.count), pa.array(np.bincount(words.text, scores, len(batch))), lists], ["doc_id", "row", "n_tokens", "score", "rare"])

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column), F.monotonically_increasing_id())
    rows = materialize(rows.mapInArrow(run, "doc_id long, row long, n_tokens long, score double, rare array<long>"), "scored-words")
    rare = rows.select("row", F.explode("rare").alias("word")).join(counted.where(~is_common), "word").groupBy("row").agg(F.sum(F.log("n")).alias("more"))
    log_prob = F.col("score") + F.coalesce("more", F.lit(0.0))
    return rows.join(rare, "row", "left").select("doc_id", "n_tokens", log_prob.alias("log_prob"), F.when(F.col("n_tokens") > 0, log_prob / F.col("n_tokens")).alias("mean_log_prob"))
