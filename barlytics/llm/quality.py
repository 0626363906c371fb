"""Quality scores: a Gaussian-kernel ridge classifier over statistics of each document.

Random Fourier features stand in for the Gaussian kernel, so that fitting needs
only sums over rows: every partition adds up its part of the normal equations
and Spark adds those.  An isotonic (never falling) curve then turns the ridge
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from barlytics.llm.words import Words, column_bytes, portions
from barlytics.sources.workspace import materialize

#: Waves per model, the ridge penalty, and the number of score steps that the calibration counts.
WAVES, PENALTY, STEPS = 192, 1e-3, 2000
_ASCII = np.arange(256)
_KINDS = {
    "upper": (_ASCII >= 65) & (_ASCII < 91),
    "lower": (_ASCII >= 97) & (_ASCII < 123),
    "digit": (_ASCII >= 48) & (_ASCII < 58),
    "stop": np.isin(_ASCII, list(b".,;:?'\"-()")),
    "symbol": np.isin(_ASCII, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
    "beyond_ascii": _ASCII >= 128,
    "line": _ASCII == 10,
}
FEATURES = [*_KINDS, "bytes", "words", "word_length", "word_spread", "short_words", "new_words", "commonest_word", "new_lines"]


def _per_text(words: Words, n: int, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many different hashes it has and how often its commonest one occurs."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    most = np.zeros(n)
    np.maximum.at(most, text[first], np.diff(np.append(first, len(text))))
    return np.bincount(text[first], minlength=n), most


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: shares of kinds of characters, and repetition of words and lines."""
    data, offsets = column_bytes(column)
    n, size = len(offsets) - 1, np.diff(offsets)
    words = Words(data, offsets)
    length = words.end - words.start
    some, n_words = np.maximum(size, 1), np.maximum(words.count, 1)
    out = []
    for kind in _KINDS.values():
        sums = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))
        out.append((sums[offsets[1:]] - sums[offsets[:-1]]) / some)
    mean = np.bincount(words.text, length, n) / n_words
    spread = np.sqrt(np.maximum(np.bincount(words.text, length.astype(float) ** 2, n) / n_words - mean**2, 0))
    different, most = _per_text(words, n, words.hashes(), words.text)
    lines = Words(data, offsets, ~_KINDS["line"])
    new_lines, _ = _per_text(lines, n, lines.hashes(), lines.text)
    out += [np.log1p(size), np.log1p(words.count), np.log1p(mean), np.log1p(spread), np.bincount(words.text, length <= 3, n) / n_words]
    out += [different / n_words, most / n_words, new_lines / np.maximum(lines.count, 1)]
    return np.stack(out, axis=1)


def statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the array ``features`` of every document, from its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = text_statistics(batch.column(1)).astype(np.float64)
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))], ["doc_id", "features"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(run, "doc_id long, features array<double>")


@dataclass(frozen=True)
class QualityModel:
    """``weights`` over the waves of standardised features; ``steps`` and ``chances`` are the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray
    seed: int

    def raw(self, features: np.ndarray) -> np.ndarray:
        return waves((features - self.mean) / self.scale, self.seed) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(features), self.steps, self.chances)


def waves(x: np.ndarray, seed: int) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel, with the plain features and a constant beside them."""
    rng = np.random.default_rng(seed)
    x = np.clip(x, -8, 8)
    angles = x @ (rng.normal(size=(x.shape[1], WAVES)) / np.sqrt(x.shape[1])) + rng.uniform(0, 2 * np.pi, WAVES)
    return np.hstack([np.sqrt(2 / WAVES) * np.cos(angles), x, np.ones((len(x), 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(FEATURES))


def fit(labelled: DataFrame, seed: int = 7) -> QualityModel | None:
    """Fit on all rows of (``features``, ``label`` 0 or 1); None when there are none."""
    sums = [f(F.col("features")[i]) for i in range(len(FEATURES)) for f in (F.avg, F.stddev_pop)]
    n, *moments = labelled.agg(F.count("*"), *sums).first()
    if not n:
        return None
    mean, scale = np.array(moments[::2]), np.maximum(np.array(moments[1::2]), 1e-6)
    size = WAVES + len(FEATURES) + 1
    upper = np.triu_indices(size + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.hstack([waves((_matrix(batch.column(0)) - mean) / scale, seed), batch.column(1).to_numpy(zero_copy_only=False)[:, None]])
            total += rows.T @ rows
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]), dtype=np.int32)), pa.array(total[upper])], ["cell", "value"])

    cells = labelled.select("features", F.col("label").cast("double")).mapInArrow(add_up, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    normal = np.zeros((size + 1, size + 1))
    at = cells["cell"].to_numpy()
    normal[upper[0][at], upper[1][at]] = normal[upper[1][at], upper[0][at]] = cells["value"].to_numpy()
    penalty = PENALTY * n * np.eye(size)
    penalty[-1, -1] = 0
    model = QualityModel(mean, scale, np.linalg.solve(normal[:-1, :-1] + penalty + 1e-9 * np.eye(size), normal[:-1, -1]), np.zeros(1), np.zeros(1), seed)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.clip(np.rint((model.raw(_matrix(batch.column(0))) + 0.5) * STEPS / 2), 0, STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], ["step", "label"])

    counts = labelled.select("features", F.col("label").cast("double")).mapInArrow(step, "step int, label double").groupBy("step").agg(F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("step").collect()
    steps, chances = rising_curve([(r["step"] * 2 / STEPS - 0.5, r["n"], r["good"]) for r in counts])
    return QualityModel(mean, scale, model.weights, steps, chances, seed)


def rising_curve(points: list[tuple[float, int, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of (place, rows, rows with label 1): neighbours whose share falls are merged."""
    blocks: list[list[float]] = []
    for place, n, good in points:
        blocks.append([place * n, n, good])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.array([b[0] / b[1] for b in blocks]), np.array([b[2] / b[1] for b in blocks])


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1, null rows are ignored) and
    holds only rows that may be learned from.  Null and empty texts are scored by
    their all-zero statistics, repeated rows once each.  Without any label every
    score is 1.0: nothing is known against a document.  Other columns are ignored.
    """
    stats = materialize(statistics(docs, id_column, text_column), "text-statistics")
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    model = fit(stats.join(known, "doc_id"), seed)
    if model is None:
        return stats.select("doc_id", F.lit(1.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip(model.score(_matrix(batch.column(1))), 0, 1))], ["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id long, score double")
