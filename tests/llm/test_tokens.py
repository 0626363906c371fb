import os
import random
import zlib

import numpy as np
import pytest

from barlytics.llm.tokens import WaveletMatrix, WordEncoder, read_documents, write_tokens
from barlytics.llm.words import Words, column_bytes
from tests.llm.rows import documents, words


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_wavelet_matrix_answers_like_a_list():
    rng = random.Random(6)
    for size in (0, 1, 7, 300):
        ids = np.array([rng.choice([0, 1, 5, 900, 49407]) for _ in range(size)], np.uint16)
        matrix = WaveletMatrix.build(ids, 16)
        assert matrix.decode().tolist() == ids.tolist()
        assert [matrix.access(i) for i in range(size)] == ids.tolist()
        for value in (0, 5, 7, 49407):
            places = np.flatnonzero(ids == value).tolist()
            assert matrix.rank(value) == len(places)
            assert matrix.rank(value, size // 2) == sum(p < size // 2 for p in places)
            assert [matrix.select(value, k) for k in range(len(places))] == places


def test_words_are_encoded_as_in_their_text(tokenizer_file):
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    whole = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(7)
    parts = ["The", "it's", "ΑΣ", "é", "́", "<|endoftext|>", "<|ENDOFTEXT|>", "a b", " ", "!!", "12a", "\x00", "\x1c", "日本", " ", "\n\t", "İ", "ﬁ", "Word,", "end. ", ",", ".", "I\u0307", "A\u030a.", "A'S, ", "wort%%%", "é!!", "×..", "a.%%%", "ß?", "x')", "l'."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)] + [None, "", " "]
    for chunk in (texts, texts[::-1]):
        ids, counts = encoder.encode(pa.array(chunk, pa.string()))
        expected = [whole.encode(t or "", add_special_tokens=False).ids for t in chunk]
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == sum(expected, [])


def test_the_only_new_word_holds_the_separator(tokenizer_file):
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    whole = Tokenizer.from_file(tokenizer_file)
    for text in ("a b", "a x\x00y", "\x00", "b \x00\x00"):
        assert encoder.encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_forgotten_words_are_learned_again(tokenizer_file, monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    monkeypatch.setattr("barlytics.llm.tokens.KNOWN_WORDS", 60)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    whole, rng = Tokenizer.from_file(tokenizer_file), random.Random(9)
    for _ in range(40):
        text = " ".join(["the", "and", *words(rng, rng.choice([5, 15, 80]))])
        assert encoder.encode(pa.array([text]))[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_round_trip_through_the_shards(spark, tmp_path, tokenizer_file):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    texts = [None, "", "x" * 50_000, *(" ".join(words(rng, rng.randint(1, 200))) for _ in range(60))]
    docs = documents(spark, texts).repartition(4)
    write_tokens(docs, str(tmp_path / "shards"), tokenizer_file)
    rows = read_documents(spark, str(tmp_path / "shards")).orderBy("doc_id").collect()
    whole, start = Tokenizer.from_file(tokenizer_file), 0
    for row, text in zip(rows, texts, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_tokens(docs.limit(0), str(tmp_path / "none"), tokenizer_file)
    assert read_documents(spark, str(tmp_path / "none")).count() == 0


def test_word_bounds_and_hashes():
    import pyarrow as pa

    texts = ["a bc", "bc a\x0b", None, "", "é b bc", " "]
    found = Words(*column_bytes(pa.array(texts)))
    assert found.count.tolist() == [2, 2, 0, 0, 2, 0]
    raw = "".join(t or "" for t in texts).encode()
    cut = [raw[a:b].decode() for a, b in zip(found.start, found.end)]
    assert cut == ["a", "bc", "bc", "a", "é b", "bc"]
    hashes = found.hashes().tolist()
    assert len(set(hashes)) == 3 and hashes[0] == hashes[3] and hashes[1] == hashes[2] == hashes[5]
