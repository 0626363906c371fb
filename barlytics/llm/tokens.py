"""Token ids in compressed shards: one wavelet matrix per run of consecutive documents.

A wavelet matrix stores the ids bit by bit, highest bit first, each plane in
the order that sorting by the planes above leaves.  With counts of set bits it
answers which id stands at a place, how often an id occurs and where, without
unpacking the others.  A shard is one row of a Parquet dataset.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window

from barlytics.llm.words import LOWER, Words, column_bytes, portions

#: Ids after which a shard ends, at the end of a document.
SHARD_TOKENS = 1 << 21
#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 1 << 19
#: New words that are encoded at once; the tokenizer takes some hundred bytes for each of their ids.
WORDS_AT_ONCE = 1 << 13
SHARD_SCHEMA = "part int, piece int, tokens long, doc_ids array<long>, doc_tokens array<long>, zeros array<long>, planes array<binary>"
#: Stands between words that are encoded together.
_BETWEEN = "\x00"
#: Words that any tokenizer keeps in one piece before it looks for ids, and how many of them are encoded together.
_PLAIN, _PLAIN_AT_ONCE = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+"), 1 << 7
_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
#: The second byte of the letters À to ÿ, whose first is 0xC3.
_ACCENTED = np.zeros(256, bool)
_ACCENTED[0x80:0xC0] = True
_ACCENTED[[0x97, 0xB7]] = False  # the signs for times and divided by
_MARKS = np.isin(np.arange(256), list(b'.,;:!?%*#$&")'))


class WaveletMatrix:
    """A sequence of ids below ``2 ** len(planes)``."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes]):
        self.size, self.zeros, self.planes = size, zeros, [np.frombuffer(p, np.uint8) for p in planes]
        self._before: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes = [], []
        for p in reversed(range(bits)):
            is_set = (ids & ids.dtype.type(1 << p)) != 0
            planes.append(np.packbits(is_set, bitorder="little").tobytes())
            low = ids.take(np.flatnonzero(~is_set))
            zeros.append(len(low))
            ids = np.concatenate((low, ids.take(np.flatnonzero(is_set))))
        return cls(len(ids), zeros, planes)

    def _ones(self, level: int, i: int) -> int:
        """Set bits of a plane before place ``i``."""
        if self._before is None:
            self._before = [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype=np.int64))) for p in self.planes]
        rest = int(self.planes[level][i >> 3]) & ((1 << (i & 7)) - 1) if i & 7 else 0
        return int(self._before[level][i >> 3]) + rest.bit_count()

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (i & 7) & 1

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = self._bit(level, i)
            i = zeros + self._ones(level, i) if bit else i - self._ones(level, i)
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (zeros + a, zeros + b) if value >> (len(self.zeros) - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before place ``end``."""
        start, end = self._range(value, self.size if end is None else end)
        return end - start

    def select(self, value: int, k: int) -> int:
        """The place of the ``k``-th occurrence of an id, from 0."""
        i = self._range(value, self.size)[0] + k
        for level in reversed(range(len(self.zeros))):
            bit = value >> (len(self.zeros) - 1 - level) & 1
            wanted = i - self.zeros[level] if bit else i
            low, high = 0, self.size - 1
            while low < high:  # the place whose bit is the wanted-th of its kind
                mid = (low + high) // 2
                ones = self._ones(level, mid + 1)
                low, high = (low, mid) if (ones if bit else mid + 1 - ones) > wanted else (mid + 1, high)
            i = low
        return i

    def decode(self) -> np.ndarray:
        """All ids in their order."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for p, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            is_set = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~is_set)] = values[:zeros]
            above[np.flatnonzero(is_set)] = values[zeros:] | values.dtype.type(1 << p)
            values = above
        return values


class WordEncoder:
    """Encodes each different word once.

    The tokenizer must drop white space, never join words across it, and keep the
    ``_MARKS`` that end a word together but apart from the letter before them.  If it
    ignores case, a word with a capital first letter counts as the same word.
    Where its vocabulary marks ends of words, words of letters need nothing else
    between them.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.between = self._encode(_BETWEEN).tolist()
        mark = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for word, i in vocabulary.items() if mark and word.endswith(mark)]] = True
        letters = " ".join(map(chr, range(0x41, 0x5B)))
        self.ignores_case = np.array_equal(self._encode(letters), self._encode(letters.lower()))
        self.forget()

    def forget(self) -> None:
        self.hashes, self.again = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.start, self.count, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _make_room(self, new: int) -> None:
        """Forget the words met in one batch only, or all if the others are too many as well."""
        kept = np.flatnonzero(self.again)
        if len(kept) + new > KNOWN_WORDS // 2:
            return self.forget()
        count = self.count[kept]
        ends = np.cumsum(count)
        self.ids = self.ids[np.repeat(self.start[kept] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
        self.hashes, self.start, self.count, self.again = self.hashes[kept], (ends - count).astype(np.int32), count, np.zeros(len(kept), bool)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row, and how many each has."""
        together = f" {_BETWEEN} ".join(words)
        ids = self._encode(together) if together.count(_BETWEEN) == len(words) - 1 and len(self.between) == 1 else None
        cuts = np.flatnonzero(ids == self.between[0]) if ids is not None else []
        if ids is not None and len(cuts) == len(words) - 1:
            return np.delete(ids, cuts), np.diff(np.concatenate(([-1], cuts, [len(ids)]))) - 1
        each = [self._encode(w) for w in words]  # a word holds the separator or its id
        return np.concatenate(each), np.array([len(e) for e in each])

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters alone, each of which has one id that ends a word."""
        ids = self._encode(" ".join(words))
        ends = np.flatnonzero(self.ends_word[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._encode_each(words)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.array([_PLAIN.fullmatch(w) is not None for w in words])
        parts, order = [], []
        for encode, chosen, size in ((self._encode_plain, plain, _PLAIN_AT_ONCE), (self._encode_each, ~plain, WORDS_AT_ONCE)):
            which = np.flatnonzero(chosen)
            order.append(which)
            parts += [encode([words[i] for i in which[a : a + size]]) for a in range(0, len(which), size)]
        ids, counts = (np.concatenate(p) for p in zip(*parts))
        start, count = np.zeros((2, len(words)), np.int64)
        order = np.concatenate(order)
        start[order], count[order] = len(self.ids) + np.cumsum(counts) - counts, counts
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.start, self.count, self.again = (np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.start, start), (self.count, count), (self.again, False)))
        self.ids = np.concatenate((self.ids, ids))

    def _words(self, column: pa.Array) -> Words:
        """The words of all texts, with the marks after a last letter as a word of their own."""
        data, offsets = column_bytes(column)
        words = Words(data, offsets)
        if len(words):
            inner = np.maximum.accumulate(np.where(_MARKS[data], 0, np.arange(len(data), dtype=np.int32)))[words.end - 1]  # the last byte before the marks
            letter = _LETTER[data[inner]] | _ACCENTED[data[inner]] & (data[inner - 1] == 0xC3) & (inner > words.start)
            marks = inner[letter & (inner < words.end - 1) & (inner >= words.start)] + 1
            words.start, words.end = (np.sort(np.concatenate((x, marks)), kind="stable") for x in (words.start, words.end))
            words.first = np.searchsorted(words.start, offsets)
        if self.ignores_case:
            words.data = data.copy()
            words.data[words.start] = LOWER[data[words.start]]
        return words

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        words = self._words(column)
        different, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) + len(different) > KNOWN_WORDS:
            self._make_room(len(different))
        at = np.minimum(np.searchsorted(self.hashes, different), max(len(self.hashes) - 1, 0))
        new = self.hashes[at] != different if len(self.hashes) else np.ones(len(different), bool)
        self.again[at[~new]] = True
        if new.any():
            raw = words.data.tobytes()
            self._learn(different[new], [raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[first[new]], words.end[first[new]])])
        at = np.searchsorted(self.hashes, different)[which]
        count = self.count[at]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(self.start[at] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
        ends = np.concatenate(([0], ends))[words.first]
        return ids, np.diff(ends)


_encoders: dict[int, WordEncoder] = {}


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to it, and write the shards to ``path`` in ascending ``doc_id`` order.

    ``WordEncoder`` says what the tokenizer must be like.  Null
    texts count as empty and get the end id alone; a null ``doc_id`` comes first;
    repeated rows are all written.  An empty table gives an empty dataset.
    """
    with open(tokenizer_file, encoding="utf-8") as file:  # the vocabulary goes with the tasks: executors need no such file
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    key = zlib.crc32(shared.value.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if key not in _encoders:
            _encoders[key] = WordEncoder(shared.value)
        encoder, piece = _encoders[key], 0
        bits = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id, 1).bit_length()
        kind = np.uint16 if bits <= 16 else np.uint32
        waiting: list[tuple[list, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            nonlocal piece
            ids, counts = np.concatenate([w[1] for w in waiting]), np.concatenate([w[2] for w in waiting])
            matrix = WaveletMatrix.build(ids, bits)
            row = [TaskContext.get().partitionId(), piece, len(ids), sum((w[0] for w in waiting), []), counts, matrix.zeros, [p.tobytes() for p in matrix.planes]]
            piece += 1
            waiting.clear()
            kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], ["part", "piece", "tokens", "doc_ids", "doc_tokens", "zeros", "planes"])

        for batch in portions(batches):
            ids, counts = encoder.encode(batch.column(1))
            ids = np.insert(ids.astype(kind), np.cumsum(counts), kind(end_id))
            waiting.append((batch.column(0).to_pylist(), ids, counts + 1))
            if sum(len(w[1]) for w in waiting) >= SHARD_TOKENS:
                yield shard()
        if waiting:
            yield shard()

    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, decoded from the shards.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, piece, size, doc_ids, counts, zeros, planes = (c[row].as_py() for c in batch.columns)
                ids = WaveletMatrix(size, zeros, planes).decode().astype("<u4")
                ends = np.cumsum(counts)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends)]
                columns = [np.full(len(counts), part, np.int32), np.full(len(counts), piece, np.int32), doc_ids, ends - counts, counts, crcs]
                kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["part", "piece", "doc_id", "within", "n_tokens", "ids_crc32"])

    decoded = shards.mapInArrow(run, "part int, piece int, doc_id long, within long, n_tokens long, ids_crc32 long")
    # One row per shard of millions of ids.
    earlier = F.sum("tokens").over(Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("part", "piece", F.coalesce(earlier, F.lit(0)).alias("before"))
    return decoded.join(starts, ["part", "piece"]).select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
