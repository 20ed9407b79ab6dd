"""Token files: exact round trips, order, checksums and the tokenizer's own ids."""

import os
import zlib

import numpy as np
import pytest

from pitchframe.llm import token_coding, token_files, word_encoding

# Made-up texts with all kinds of white space next to each other.
TEXTS = ["", None, " ", "a", "Hello  WORLD\n\tx<|endoftext|> y", "it's 1234 don't!! ÀÉ é été à  b ", "x" * 5000,
         "   x", "é   x 　 y  z", "a \x85 b", " lead", "trail ", "a b ", "  ", "x y",
         "same words again and again " * 2000]


@pytest.fixture(scope="module")
def spec():
    return word_encoding.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("ids", [[], [5], [0] * 50_000, [7, 8, 9] * 4000,
                                 np.random.default_rng(1).integers(0, 50_257, 30_000).tolist(),
                                 np.random.default_rng(2).zipf(1.3, 60_000).clip(0, 999).tolist()])
def test_blocks_round_trip(ids):
    block = token_coding.encode_block(np.array(ids, np.int64), 50_257)
    assert token_coding.decode_block(block).tolist() == ids


def test_context_is_worth_bits():
    ids = np.random.default_rng(3).integers(0, 5000, 3000)
    assert len(token_coding.encode_block(np.tile(ids, 30), 50_257)) < 0.3 * 90_000 * np.log2(5000) / 8


def test_changed_bytes_are_found():
    block = bytearray(token_coding.encode_block(np.arange(3000), 50_257))
    block[-2000] ^= 1
    with pytest.raises(ValueError):
        token_coding.decode_block(bytes(block))


@pytest.mark.parametrize("block_ids", [20, 1 << 20])
def test_files(spark, spec, tmp_path, block_ids):
    rows = [((i * 7) % 16, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    token_files.write_tokens(docs.repartition(3), spec, f"{tmp_path}/tokens", block_ids=block_ids)
    tokenizer, start = word_encoding.load_tokenizer(spec), 0
    found = sorted(token_files.read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id is not None and r.doc_id for r in found] == sorted(r[0] is not None and r[0] for r in rows)
    texts = {}
    for doc_id, text, _ in rows:
        texts.setdefault(doc_id, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    for r in found:
        assert r.start == start and r.ids in texts[r.doc_id]
        start += len(r.ids)
    sums = {(r.doc_id, r.start): (r.n_tokens, r.ids_crc32)
            for r in token_files.token_checksums(spark, f"{tmp_path}/tokens").collect()}
    assert sums == {(r.doc_id, r.start): (len(r.ids), zlib.crc32(np.array(r.ids, "<u4"))) for r in found}


def test_empty_table(spark, spec, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), spec, f"{tmp_path}/tokens")
    assert token_files.read_tokens(spark, f"{tmp_path}/tokens").count() == 0
