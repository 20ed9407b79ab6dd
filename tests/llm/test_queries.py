"""The corpus jobs over whole tables, on a small made-up corpus."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from pitchframe.llm import queries
from pitchframe.llm.word_encoding import load_tokenizer


@pytest.fixture(scope="module")
def rows():
    """Texts of two made-up languages; toxic ones have a curse, bad ones shout."""
    pick = random.Random(9)
    found = []
    for i in range(600):
        lang = pick.choice(["xx", "yy"])
        text = " ".join("".join(pick.choice("abcde" if lang == "xx" else "vwxyz") for _ in range(5)) for _ in range(60))
        toxic, good = pick.random() < 0.2, pick.random() < 0.6
        found.append((i, (text if good else text.upper()) + " cursed" * toxic, lang, int(toxic), int(good)))
    return found + [(600, None, None, None, None), (601, "", "xx", None, None), (602, "12 34", None, None, None)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    (spark.createDataFrame([(i, text, lang, "s") for i, text, lang, _, _ in rows],
                           "doc_id long, text string, lang string, source string").repartition(3)
     .write.parquet(f"{path}/documents.parquet"))
    spark.createDataFrame([(i, toxic, good) for i, _, _, toxic, good in rows], "doc_id long, toxic int, quality int").write.parquet(
        f"{path}/labels.parquet")
    return path


def part(i, parts):
    return zlib.crc32(str(i).encode()) % parts


def collected(frame, columns, rows):
    found = {r.doc_id: r for r in frame.collect()}
    assert frame.columns[:len(columns)] == columns and sorted(found) == [r[0] for r in rows]
    return found


@pytest.mark.parametrize("job, parts, held, label", [(queries.toxicity_scores, 4, 2, 3), (queries.quality_scores, 5, 0, 4)])
def test_label_scores(spark, rows, tables, job, parts, held, label):
    found = collected(job(spark, tables), ["doc_id", "held_out", "score", "predicted"], rows)
    assert all(r.held_out == (part(i, parts) == held) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
               for i, r in found.items())
    unseen = [r for r in rows if found[r[0]].held_out and r[label] is not None]
    assert sum(found[r[0]].predicted == r[label] for r in unseen) > 0.95 * len(unseen)


def test_languages(spark, rows, tables):
    found = collected(queries.document_languages(spark, tables), ["doc_id", "held_out", "lang_pred", "score"], rows)
    assert all(r.held_out == (part(i, 4) == 2) and 0 <= r.score <= 1 for i, r in found.items())
    assert {found[i].lang_pred for i in (600, 601, 602)} == {"und"}
    assert all(found[i].lang_pred == lang for i, _, lang, _, _ in rows[:600])


def test_shards(spark, rows, tables):
    found = collected(queries.document_shards(spark, tables),
                      ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"], rows)
    assert {(r.law, r.grown_shard) for r in found.values()} == {("bytes", None)}
    for i, text, *_ in rows:
        data = (text or "").encode()
        assert (found[i].size, found[i].text_crc32) == (len(data) + 16, zlib.crc32(data))
    assert len({(r.shard, r.slot) for r in found.values()}) == len(rows) and {r.shard for r in found.values()} == {*range(40)}


def test_copies_and_near_copies(spark, rows, tables):
    found = collected(queries.document_copies(spark, tables), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"], rows)
    assert (found[600].keep_id, found[600].group_size, found[600].kept, found[601].kept) == (601, 2, False, True)
    found = collected(queries.near_copies(spark, tables), ["doc_id", "fingerprint", "component_id"], rows)
    assert found[600].fingerprint == found[601].fingerprint == "0" * 16 and found[601].component_id == 600


def test_passages_and_benchmark(spark, rows, tables):
    spark.createDataFrame([(7, rows[3][1]), (8, "nothing")], "item_id long, text string").write.mode("overwrite").parquet(
        f"{tables}/benchmark.parquet")
    found = collected(queries.benchmark_overlap(spark, tables), ["doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                                                                 "contaminated"], rows)
    assert [i for i, r in found.items() if r.contaminated] == [3]
    assert found[3].n_hit == found[3].n_words and found[3].items_sha256 == hashlib.sha256(b"7").hexdigest()
    found = collected(queries.repeated_passages(spark, tables), ["doc_id", "n_words", "n_removed", "kept_sha256"], rows)
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (found[i].n_words, found[i].n_removed) == (len(words), 0)
        assert found[i].kept_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest()


def test_token_counts(spark, rows, tables):
    found = collected(queries.encoded_documents(spark, tables), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], rows)
    tokenizer = load_tokenizer(queries._tokenizer("word_bpe_49k.json"))
    assert all(found[i].n_tokens == len(tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text, *_ in rows)
    found = collected(queries.token_file_contents(spark, tables), ["doc_id", "start", "n_tokens", "ids_crc32"], rows)
    start = 0
    tokenizer = load_tokenizer(queries._tokenizer("byte_bpe_50k.json"))
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))
        start += len(ids)
