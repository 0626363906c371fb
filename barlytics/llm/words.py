"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

An Arrow string column stores its texts back to back.  Working on those bytes
finds, hashes and counts the words of a whole batch without making a Python
string for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_P = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_Q = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1
_WORDS_AT_ONCE = 1 << 14

#: True for the bytes of words that white space (space, \t \n \v \f \r) separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: True for ASCII letters and digits and for every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's start in them, with the end last; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[ends[0] : ends[-1]], ends - ends[0]


def portions(batches: Iterator[pa.RecordBatch], text: int = 1, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few MB of text each, so that memory follows the longest text and not the row count."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()  # a worker that waits for its next task keeps its memory


class Words:
    """The words of a batch of texts: ``start`` and ``end`` in the bytes, and the ``text`` each belongs to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False):
        self.data = LOWER[data] if lower else data
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_bytes[data]
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        stops = inside[:-1] & ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts]  # a text's first word does not continue the text before it
        stops[cuts - 1] = inside[cuts - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, offsets)  # of each text, the number of words before it
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.count)), self.count)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self), np.uint64)
        for a in range(0, len(self), _WORDS_AT_ONCE):
            start, end = self.start[a : a + _WORDS_AT_ONCE], self.end[a : a + _WORDS_AT_ONCE]
            base = start[0]
            power, inverse = _powers(int(end[-1] - base) + 1)
            sums = np.zeros(end[-1] - base + 1, np.uint64)
            np.cumsum((self.data[base : end[-1]].astype(np.uint64) + np.uint64(1)) * power[: end[-1] - base], out=sums[1:])
            out[a : a + _WORDS_AT_ONCE] = mix((sums[end - base] - sums[start - base]) * inverse[start - base])
        return out

    def runs(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``n`` consecutive words of one text, its first word's index and its hash."""
        whole, last = self.windows(n), max(len(self) - n + 1, 0)
        total, factor = np.zeros(last, np.uint64), 1
        for i in range(n):
            total += hashes[i : i + last] * np.uint64(factor)
            factor = factor * _Q & _MASK
        return whole, mix(total[whole])

    def windows(self, n: int) -> np.ndarray:
        """The first words of all runs of ``n`` consecutive words of one text."""
        return np.flatnonzero(self.text[: max(len(self) - n + 1, 0)] == self.text[n - 1 :])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_cache: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse modulo 2**64."""
    if len(_cache.get("power", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, base in (("power", _P), ("inverse", pow(_P, -1, 1 << 64))):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _cache[name] = np.cumprod(powers, dtype=np.uint64)
    return _cache["power"], _cache["inverse"]
