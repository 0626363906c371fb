"""Find personal data: written forms by rule, and what the rules miss by the look of the words around.

Rules find e-mail and network addresses, card and phone numbers in their usual
forms.  A linear-chain conditional random field, trained on a small labelled
table, reads the shapes of all words (how many digits, which marks, capitals)
with those of their neighbours and names the kind of each word.  Its finds are
kept where they pass the same checks as the rules' and overlap none of theirs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from barlytics.llm.personal_examples import EXAMPLES
from barlytics.llm.words import Words, column_bytes, portions

#: Spans are listed by kind in this order; the rules know all but the last.
KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "spans array<struct<kind:string,start:int,end:int,by_rule:boolean>>"
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: The lookbehind changes no match: a number is either taken from its first digit or not at all.
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether text that looks like this kind of number can be one."""
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in text.split(".")))
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and _passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def find_by_rule(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data in its usual written forms, in time linear in the text's length."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1)
        after = at + 1
        if start < at and domain:
            found.append(("email", start, domain.end()))
            after = domain.end()
        at = text.find("@", after)
    for kind, pattern in _NUMBERS.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


_BYTE = np.arange(256)
_CLASSES = {
    "digit": (_BYTE >= 48) & (_BYTE < 58),
    "lower": (_BYTE >= 97) & (_BYTE < 123) | (_BYTE >= 128),
    "upper": (_BYTE >= 65) & (_BYTE < 91),
    "at": _BYTE == ord("@"),
    "dot": _BYTE == ord("."),
    "dash": np.isin(_BYTE, list(b"-/")),
}
_FIRST = np.zeros(256, np.int64)  # what a word begins with: something else, a letter, a digit, +, a bracket or a quote
for _kind, _bytes in enumerate((_CLASSES["lower"] | _CLASSES["upper"], _CLASSES["digit"], _BYTE == ord("+"), np.isin(_BYTE, list(b"([{<")), np.isin(_BYTE, list(b"\"'=")))):
    _FIRST[_bytes] = _kind + 1
_DIGITS, _LENGTHS = np.array([1, 2, 3, 4, 5, 7, 9, 13, 20]), np.array([3, 6, 13, 25])
#: Numbers of values of each part of a word's shape: digits, letters, @, dots, dashes, first character, length.
SHAPE = (10, 4, 2, 4, 3, 6, 5)
#: Parts that are also looked at together.
_TOGETHER = ((0, 1), (0, 3, 4), (0, 5, 6))


def word_shapes(words: Words) -> np.ndarray:
    """One number for each word that stands for its whole shape."""
    count = {}
    for name, kind in _CLASSES.items():
        sums = np.concatenate(([0], np.cumsum(kind[words.data], dtype=np.int32)))
        count[name] = sums[words.end] - sums[words.start]
    parts = (
        np.searchsorted(_DIGITS, count["digit"], "right"),
        (count["lower"] > 0) + 2 * (count["upper"] > 0),
        count["at"] > 0,
        np.minimum(count["dot"], 3),
        np.minimum(count["dash"], 2),
        _FIRST[words.data[words.start]],
        np.searchsorted(_LENGTHS, words.end - words.start, "right"),
    )
    return np.ravel_multi_index(tuple(p.astype(np.int64) for p in parts), SHAPE) if len(words) else np.zeros(0, np.int64)


def _shape_features() -> np.ndarray:
    """For each shape, the numbers of its features."""
    parts, columns, first = np.array(np.unravel_index(np.arange(np.prod(SHAPE)), SHAPE)), [], 0
    for chosen in (*((i,) for i in range(len(SHAPE))), *_TOGETHER):
        sizes = tuple(SHAPE[i] for i in chosen)
        columns.append(first + np.ravel_multi_index(tuple(parts[list(chosen)]), sizes))
        first += int(np.prod(sizes))
    return np.stack(columns, axis=1)


@dataclass(frozen=True)
class WordTagger:
    """A trained chain over labels 0 (nothing) and 1 up (``KINDS``).

    ``by_shape`` and ``by_word`` hold what a word's shape, and the word itself if
    it is one of ``known``, say for each label of the word before, of the word
    itself and of the word after.  Both ends of a text count as label 0.
    """

    by_shape: np.ndarray
    by_word: np.ndarray
    known: np.ndarray
    steps: np.ndarray

    def scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The words that may have another label than 0, and what they and their neighbours say for each label.

        Label 0 is certain where it leads by more than the labels of the words
        around can make up for.  Most words are ruled out by the least lead that
        each part gives it over any label; the rest are added up label by label.
        """
        shapes, known = word_shapes(words), _which(self.known, words.hashes())
        detour = self.steps[:, None, :] + self.steps.T  # from the first index to the second by way of the third
        most = (detour - detour[:, :, :1]).max(axis=(0, 1))[1:] + 1e-3
        side = np.ones(len(words) + 1, bool)  # between two texts
        side[1:-1] = words.text[1:] != words.text[:-1]
        lead = np.zeros(len(words), np.float32)
        for table, own in ((self.by_shape, shapes), (self.by_word, known)):
            least = (table[:, :, :1] - table[:, :, 1:]).min(axis=2)
            lead += least[1][own]
            lead[:-1] += np.where(side[1:-1], 0, least[0][own[1:]])
            lead[1:] += np.where(side[1:-1], 0, least[2][own[:-1]])
        at = np.flatnonzero(lead <= most.max())
        total = np.zeros((len(at), len(self.steps)), np.float32)
        for table, own in ((self.by_shape, shapes), (self.by_word, known)):
            total += table[1][own[at]]
            for block, step, edge in ((0, 1, side[at + 1]), (2, -1, side[at])):
                total[~edge] += table[block][own[at[~edge] + step]]
        open_ = ~(total[:, :1] - total[:, 1:] > most).all(axis=1)
        return at[open_], total[open_]

    def labels(self, words: Words) -> np.ndarray:
        """The likeliest labels of all words together (Viterbi).

        The words on the two sides of a certain one do not depend on each other.  So
        only the stretches between such words are searched, all at the same time.
        """
        steps, found = self.steps, np.zeros(len(words), np.int8)
        at, scores = self.scores(words)
        if not len(at):
            return found
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (words.text[at[1:]] != words.text[at[:-1]])
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(at)))
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        best, came = scores[start] + steps[0], []
        for t in range(1, length[0]):
            n = np.searchsorted(-length, -t)  # the stretches that have a word here
            ways = best[:n, :, None] + steps
            came.append(ways.argmax(axis=1).astype(np.int8))
            best[:n] = ways.max(axis=1) + scores[start[:n] + t]
        label = (best + steps[:, 0]).argmax(axis=1)
        for t in range(length[0] - 1, -1, -1):
            n = np.searchsorted(-length, -t)
            found[at[start[:n] + t]] = label[:n]
            if t:
                label[:n] = came[t - 1][np.arange(n), label[:n]]
        return found


def _which(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """1 plus the place of each hash among the known ones, or 0."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0)


def read_examples(examples: str) -> tuple[Words, np.ndarray]:
    """The words of all marked lines, and their labels."""
    texts, labels = [], []
    for line in filter(None, examples.splitlines()):
        text, spans = "", []
        for i, piece in enumerate(re.split(r"\{(\w+\|[^}]*)\}", line)):
            if i % 2:
                kind, piece = piece.split("|")
                spans.append((len(text), len(text) + len(piece), KINDS.index(kind) + 1))
            text += piece
        texts.append(text)
        labels += [next((k for a, b, k in spans if m.start() < b and m.end() > a), 0) for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    return Words(*column_bytes(pa.array(texts))), np.array(labels)


def train(examples: str = EXAMPLES, rounds: int = 300, rate: float = 0.05, penalty: float = 2e-3, step_penalty: float = 0.05) -> WordTagger:
    """Fit the chain to labelled lines: raise the conditional likelihood of their labels by gradient steps."""
    words, gold = read_examples(examples)
    plain = np.logical_and.reduceat(~(_CLASSES["digit"] | _CLASSES["at"])[words.data], np.stack([words.start, np.minimum(words.end, len(words.data) - 1)], 1).ravel())[::2]
    known = np.unique(words.hashes()[plain])
    shape_features, n_labels = _shape_features(), len(KINDS) + 1
    n_shape = shape_features.max() + 1
    width = n_shape + len(known) + 1
    own = np.hstack([shape_features[word_shapes(words)], n_shape + _which(known, words.hashes())[:, None]])
    none = np.full_like(own, 3 * width)  # a feature that never counts
    before, after = none.copy(), none.copy()
    inside = np.flatnonzero(words.text[1:] == words.text[:-1])
    after[inside], before[inside + 1] = own[inside + 1], own[inside] + 2 * width
    active = np.hstack([after, own + width, before])

    n_texts, longest = len(words.count), words.count.max()
    place = np.arange(len(words)) - words.first[words.text]
    there = np.zeros((longest, n_texts), bool)
    there[place, words.text] = True
    weights, steps = np.zeros((3 * width + 1, n_labels)), np.zeros((n_labels, n_labels))
    target = np.eye(n_labels)[gold]
    last = words.first[1:] - 1
    seen = np.zeros_like(steps)
    np.add.at(seen, (gold[inside], gold[inside + 1]), 1)
    np.add.at(seen, (0, gold[words.first[:-1]]), 1)
    np.add.at(seen, (gold[last], 0), 1)
    slopes = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, steps)]
    for turn in range(1, rounds + 1):
        scores = np.zeros((longest, n_texts, n_labels))
        scores[place, words.text] = weights[active].sum(axis=1)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[0] = scores[0] + steps[0]
        for t in range(1, longest):
            forward[t] = np.where(there[t][:, None], _log_sum(forward[t - 1][:, :, None] + steps, 1) + scores[t], forward[t - 1])
        backward[-1] = steps[:, 0]
        for t in range(longest - 2, -1, -1):
            onward = _log_sum(steps + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
            backward[t] = np.where(there[t + 1][:, None], onward, steps[:, 0])
        total = _log_sum(forward[-1] + steps[:, 0], 1)
        chance = np.exp(forward + backward - total[:, None])[place, words.text]
        pairs = forward[:-1, :, :, None] + steps + (scores[1:] + backward[1:])[:, :, None, :] - total[:, None, None]
        expected = np.exp(pairs[there[1:]]).sum(axis=0)
        expected[0] += chance[words.first[:-1]].sum(axis=0)
        expected[:, 0] += chance[last].sum(axis=0)
        slope = np.zeros_like(weights)
        np.add.at(slope, active, (chance - target)[:, None, :])
        slope[[n_shape, n_shape + width, n_shape + 2 * width, -1]] = 0  # an unknown word says nothing
        for param, gradient, (first, second) in zip((weights, steps), (slope + penalty * weights, expected - seen + step_penalty * steps), slopes):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            param -= rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    by_part = weights[:-1].reshape(3, width, n_labels)
    by_shape = by_part[:, shape_features].sum(axis=2)
    return WordTagger(by_shape.astype(np.float32), by_part[:, n_shape:].astype(np.float32), known, steps.astype(np.float32))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


_AROUND = " \t\n\r\v\f.,;:!?\"'`|*#$%&=<>{}"
_SPELLED = ((re.compile(r"\s*[\[(]?(?:\bat\b|@)[\])]?\s*", re.I), "@"), (re.compile(r"\s*[\[(]?(?:\bdot\b|\.)[\])]?\s*", re.I), "."))
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_SECRET = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_+/-]{20,200}")


def _confirm(kind: str, text: str) -> bool:
    """Whether words that the chain calls this kind can be read as it."""
    if kind in ("email", "ip"):
        for pattern, sign in _SPELLED:
            text = pattern.sub(sign, text)
        return bool(_EMAIL.fullmatch(text)) if kind == "email" else bool(_NUMBERS["ip"].fullmatch(text)) and is_valid(kind, text)
    if kind == "secret":
        return bool(_SECRET.fullmatch(text))
    return bool(re.fullmatch(r"[0-9+(][0-9 ()./+-]*[0-9]", text)) and is_valid(kind, text)


def _trim(text: str, start: int, end: int) -> tuple[int, int]:
    piece = text[start:end]
    start, end = start + len(piece) - len(piece.lstrip(_AROUND)), end - len(piece) + len(piece.rstrip(_AROUND))
    if text[start:end].count("=") and not text[start:end].startswith("="):  # name="value"
        start += text[start:end].rfind("=") + 1
        return _trim(text, start, end)
    return start, max(start, end)


def find_by_words(text: str, stretches: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what can be confirmed: a stretch of words with one label as a whole, or else its single words."""
    found = []
    for label, places in stretches:
        kind = KINDS[label - 1]
        for tries in ([(places[0][0], places[-1][1])], places):
            spans = [_trim(text, a, b) for a, b in tries]
            good = [(kind, a, b) for a, b in spans if b > a and _confirm(kind, text[a:b])]
            if good:
                found += good
                break
    return found


def find_personal_data(docs: DataFrame, tagger: WordTagger | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``by_rule``) of every document, by kind and start.

    Places count characters from 0, ``end`` is the first one after.  ``by_rule``
    tells spans in a usual written form from those that only the words' shapes
    gave away; the latter overlap none of the former.  Null and empty texts have
    no spans; repeated rows each have their own.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or train())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            data, offsets = column_bytes(batch.column(1))
            words = Words(data, offsets)
            stretches = _stretches(words, offsets, shared.value.labels(words))
            rows = []
            for k, text in enumerate(batch.column(1).to_pylist()):
                spans = [(kind, a, b, True) for kind, a, b in find_by_rule(text)] if text else []
                if k in stretches:
                    taken = sorted((a, b) for _, a, b, _ in spans)
                    ends = np.maximum.accumulate([0, *(b for _, b in taken)])
                    starts = np.array([a for a, _ in taken], np.int64)
                    for kind, a, b in find_by_words(text, stretches[k]):
                        if ends[np.searchsorted(starts, b)] <= a:
                            spans.append((kind, a, b, False))
                rows.append([dict(zip(("kind", "start", "end", "by_rule"), s)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(run, f"doc_id long, {SPANS}")


def _stretches(words: Words, offsets: np.ndarray, labels: np.ndarray) -> dict[int, list[tuple[int, list[tuple[int, int]]]]]:
    """For each text with labelled words, its stretches of one label: the label, and each word's start and end in characters."""
    at = np.flatnonzero(labels)
    if not len(at):
        return {}
    letters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80, dtype=np.int64)))
    first = letters[offsets[words.text[at]]]
    starts, ends = (letters[words.start[at]] - first).tolist(), (letters[words.end[at]] - first).tolist()
    found: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    last = None
    for i, text, label, start, end in zip(at.tolist(), words.text[at].tolist(), labels[at].tolist(), starts, ends):
        if last != (i - 1, text, label):
            found.setdefault(text, []).append((label, []))
        found[text][-1][1].append((start, end))
        last = (i, text, label)
    return found
