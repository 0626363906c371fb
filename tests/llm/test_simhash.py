import random

import pyspark.sql.functions as F
import xxhash

from barlytics.llm.components import components
from barlytics.llm.simhash import close_fingerprints, fingerprint, near_duplicates, pairs_within
from tests.llm.rows import documents, words


def slow_fingerprint(text):
    found = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    grams = [b" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_pairs_within_finds_all_close_values():
    rng = random.Random(1)
    for radius in (0, 1, 2, 3, 5):
        base = rng.getrandbits(64)
        values = list({base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(60)})
        slow = {frozenset((a, b)) for a in values for b in values if a != b and (a ^ b).bit_count() <= radius}
        assert {frozenset(p) for p in pairs_within(values, radius)} == slow


def test_links_match_comparing_all(spark):
    rng = random.Random(2)
    bases = [rng.getrandbits(64) for _ in range(20)]
    values = list({b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))) for b in bases for _ in range(15)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2).collect()
    slow = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert {frozenset(r) for r in links} == slow


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = words(rng, 400)
    texts = [None, "", " \t", "One", "one", "TWO words", "É é", "x" * 200_000, "a b c " * 5000]
    texts += [" ".join(base)] * 3 + [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 400, 40)]
    texts += [" ".join(words(rng, 30)) for _ in range(20)]
    rows = near_duplicates(documents(spark, texts).union(documents(spark, texts[:1]))).collect()
    assert len(rows) == len(texts) + 1
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 2]
    expected = groups(links, prints)
    assert {r.doc_id: r.fingerprint & (2**64 - 1) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert fingerprint(b"") == 0


def test_spark_hash_is_the_same_xxh64(spark):
    text = "some words é of forty bytes and a few more"
    assert spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] & (2**64 - 1) == xxhash.xxh64_intdigest(text, 42)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (300, 300)]
    links += [(rng.randint(400, 480), rng.randint(400, 480)) for _ in range(50)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups(links, {n for link in links for n in link})
    for a, b in links:
        assert a == b or found[a] == found[b]
    assert len({found.get(n, n) for n in expected}) == len(set(expected.values()))


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
