"""Personal data: rules against plain patterns, the chain against all label sequences, and lines it has not seen.

All names, numbers, addresses and keys here are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pyarrow as pa

from barlytics.llm.personal import KINDS, find_by_rule, find_personal_data, is_valid, train
from barlytics.llm.words import Words, column_bytes
from tests.llm.rows import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if k == "email" or is_valid(k, m[0])]


def test_rules_equal_plain_patterns():
    rng = random.Random(31)
    pieces = ["a", "Z", "@", "@b.c", ".", "-", " ", "+", "+1", "(", ")", "255", "256", "10.0.0.1", "4111111111111111", "4111 1111-1111 1111", "555", "é", "0", "_"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert find_by_rule(text) == by_pattern(text), text


def test_checks():
    assert is_valid("card", "4111 1111 1111 1111") and not is_valid("card", "4111 1111 1111 1112") and not is_valid("card", "4" * 12)
    assert is_valid("ip", "255.0.000.1") and not is_valid("ip", "256.0.0.1") and not is_valid("ip", "1.1.1." + "9" * 5000)
    assert is_valid("phone", "+123456789") and not is_valid("phone", "+12345678") and not is_valid("phone", "+" + "1" * 16)


def test_labels_are_the_best_of_all_sequences():
    tagger = train()
    texts = ["call (212) 555-0147 now", "at dot 4111 1111", "a b token = x9", "from 10.0.0.1", "7 7 7 7 7"]
    words = Words(*column_bytes(pa.array(texts)))
    at, some = tagger.scores(words)
    found = tagger.labels(words)
    assert set(np.flatnonzero(found)) <= set(at)
    scores = full_scores(tagger, words)
    assert np.allclose(scores[at], some, atol=1e-4)
    for a, b in zip(words.first, words.first[1:]):
        def total(labels):
            steps = sum(tagger.steps[x, y] for x, y in zip((0, *labels), (*labels, 0)))
            return steps + sum(scores[a + i, x] for i, x in enumerate(labels))
        best = max(map(total, itertools.product(range(len(KINDS) + 1), repeat=int(b - a))))
        assert abs(total(tuple(found[a:b])) - best) < 1e-4


def full_scores(tagger, words):
    from barlytics.llm.personal import _which, word_shapes

    shapes, known = word_shapes(words), _which(tagger.known, words.hashes())
    out = np.zeros((len(words), len(tagger.steps)))
    for i in range(len(words)):
        for block, j in ((0, i + 1), (1, i), (2, i - 1)):
            if 0 <= j < len(words) and words.text[j] == words.text[i]:
                out[i] += tagger.by_shape[block][shapes[j]] + tagger.by_word[block][known[j]]
    return out


def test_unseen_lines(spark):
    texts = [
        "Please ring (312) 555-0171 and wait.",
        "the number is 646-555-0102, thanks",
        "send it to max at example dot net today",
        "token = \"77af778b51abd4a3c51c5ddd97204a9c3ae614eb\" was found",
        "paid with 4242.4242.4242.4242 at noon",
        "both 4242424242424242 4111111111111111 were used",
        "Version 3.11.2 of 2023 has 120 files and 14000 lines.",
        "the sea and the sun and a dog",
        "in 1999, 4111111111111112 of them",
    ]
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in find_personal_data(documents(spark, texts)).collect()}
    assert found == {
        0: [("phone", "(312) 555-0171")],
        1: [("phone", "646-555-0102")],
        2: [("email", "max at example dot net")],
        3: [("secret", "77af778b51abd4a3c51c5ddd97204a9c3ae614eb")],
        4: [("card", "4242.4242.4242.4242")],
        5: [("card", "4242424242424242"), ("card", "4111111111111111")],
        6: [], 7: [], 8: [],
    }


def test_odd_rows(spark):
    long = "x" * 300_000 + " é 192.0.2.7 " + "7" * 200_000 + " " + "1 " * 50_000 + "a@b.cd " * 3000
    texts = [None, "", " \n", "é1 ü a@b.cd", long]
    docs = documents(spark, texts)
    found = {}
    for r in find_personal_data(docs.union(docs.where("doc_id = 3"))).collect():
        found.setdefault(r.doc_id, []).append([(s.kind, s.start, s.end, s.by_rule) for s in r.spans])
    assert found[0] == found[1] == found[2] == [[]] and found[3] == [[("email", 5, 11, True)]] * 2
    emails = [("email", m.start(), m.end(), True) for m in re.finditer("a@b.cd", long)]
    assert [s for s in found[4][0] if s[3]] == [*emails, ("ip", 300_003, 300_012, True)]
    assert find_personal_data(docs.limit(0)).count() == 0
