"""Encoding by distinct words equals encoding whole texts."""

import hashlib
import os

import numpy as np
import pytest

from pitchframe.llm import word_encoding

# Made-up texts with odd characters, special tokens and unusual spacing.
TEXTS = ["", None, "  ", "a", "Hello  WORLD\n\tx<|endoftext|>y <|startoftext|>", "it's 1234 don't!! ÀÉ é İstanbul Σας",
         "x" * 5000, " a　b", "A\x00b", "same same SAME", "same same SAME"]


@pytest.fixture(scope="module")
def spec():
    return word_encoding.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra")],
                                 "doc_id long, text string, ids string")


def test_digests_equal_the_tokenizer(docs, spec):
    tokenizer = word_encoding.load_tokenizer(spec)
    rows = {r.doc_id: r for r in word_encoding.round_trip_digests(docs, spec).collect()}
    assert len(rows) == len(TEXTS) + 1
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_encode_then_decode(docs, spec):
    tokenizer = word_encoding.load_tokenizer(spec)
    encoded = word_encoding.encode(docs, spec)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    texts = {r.doc_id: r.text for r in word_encoding.decode(encoded, spec).collect()}
    for i, text in enumerate(TEXTS):
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert texts[i] == tokenizer.decode(ids[i], skip_special_tokens=False)


def test_a_full_table_restarts(spec):
    import pyarrow as pa

    small, large = (word_encoding.WordTable(spec, word_encoding.space_separated, n) for n in (3, 1000))
    for texts in (["one two"], ["three four five"], ["one six"]):
        assert [x.tolist() for x in small.encode(pa.array(texts))] == [x.tolist() for x in large.encode(pa.array(texts))]


def test_empty_table(docs, spec):
    assert word_encoding.round_trip_digests(docs.limit(0), spec).count() == 0


def test_long_words_are_told_apart(spark, spec):
    """Two made-up words whose polynomial hashes modulo 2 ** 64 agree."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [one, one.translate(str.maketrans("ab", "ba"))]
    tokenizer = word_encoding.load_tokenizer(spec)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.ids for r in word_encoding.encode(docs, spec).collect()}
    assert [found[0], found[1]] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
