"""Language identification by compression: the dictionary that shortens a text most names its language.

Each language has a zstandard dictionary of plain sample text.  Whole texts are
compressed in pieces, each piece with every dictionary, so that long texts are
also judged by the dictionaries and not by their own repetition.  A-Z count as
small letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import zstandard
from pyspark.sql import DataFrame

from barlytics.llm.words import LOWER, column_bytes, portions
from barlytics.sources.workspace import materialize

#: Bytes of sample text in a dictionary, and of text that is compressed at once.
DICTIONARY_BYTES, PIECE_BYTES = 1 << 16, 2048
#: Lower levels miss the short matches that tell languages apart.
LEVEL = 9
#: Documents per language from which the dictionary is put together, on average.
SAMPLE_ROWS = 200
UNKNOWN = "und"


def language_samples(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, bytes]:
    """Sample text of every language of (``text``, ``lang``, ``chance``), in about equal parts from anywhere in each sampled document."""
    counts = materialize(labelled.groupBy("lang").count(), "language-counts")
    drawn = labelled.join(counts, "lang").where(F.pmod("chance", F.col("count")) < sample_rows).dropDuplicates(["lang", "chance"])
    part = DICTIONARY_BYTES // sample_rows * 4
    first = F.pmod(F.shiftright("chance", 20), F.greatest(F.length("text") - part, F.lit(0)) + 1).cast("int") + 1
    rows = drawn.select("lang", "count", "chance", F.substring("text", first, F.lit(part)).alias("part")).orderBy("lang", "chance").toArrow().to_pylist()
    samples: dict[str, bytes] = {}
    for row in sorted(rows, key=lambda r: (-r["count"], r["lang"], r["chance"])):  # the commonest language first: it wins ties
        samples[row["lang"]] = (samples.get(row["lang"], b"") + b"\n" + row["part"].encode().lower())[-DICTIONARY_BYTES:]
    return samples


def identify(docs: DataFrame, labelled: DataFrame, least_margin: float = 0.01, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``sure`` of every document.

    ``labelled`` (``text``, ``lang``) holds the rows to learn from; those with a
    null are ignored.  A text without a letter, also a null one, and every text if
    nothing can be learned, is ``und`` with score 0.  ``score`` is the best
    language's part of the weights ``2 ** (-extra bytes / 8)``; ``sure`` is false
    where the second best is less than ``least_margin`` of the size behind, and a
    caller that wants no doubtful answers drops those rows.
    """
    known = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64(F.lit(3), "text").alias("chance"))
    samples = docs.sparkSession.sparkContext.broadcast(language_samples(known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, packers = list(samples.value), []
        for sample in samples.value.values():
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))
        for batch in portions(batches):
            data, offsets = column_bytes(batch.column(1))
            rows = []
            for a, b, lettered in zip(offsets, offsets[1:], batch.column(2).to_pylist()):
                if not lettered or not names:
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                text = LOWER[data[a:b]].tobytes()
                pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
                sizes = np.array([sum(len(p.compress(piece)) for piece in pieces) for p in packers])
                best = int(sizes.argmin())
                weights = np.exp2(np.maximum(sizes[best] - sizes, -400) / 8)
                margin = (np.partition(sizes, 1)[1] - sizes[best]) / sizes[best] if len(sizes) > 1 else 1.0
                rows.append((names[best], float(1 / weights.sum()), bool(margin >= least_margin)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "sure"])

    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col(id_column).cast("long"), F.col(text_column), lettered).mapInArrow(run, "doc_id long, lang_pred string, score double, sure boolean")
