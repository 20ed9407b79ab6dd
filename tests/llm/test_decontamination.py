"""Winnowed windows against a search of every window."""

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from pitchframe.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def compare(spark, texts, items, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.find_benchmark_windows(docs, benchmark, **options).collect()
    report = {r.doc_id: r for r in decontamination.contamination_report(docs, benchmark).collect()}
    clean = decontamination.drop_contaminated(docs, benchmark, **options)
    assert clean.schema == docs.schema
    kept = {r.doc_id for r in clean.collect()}
    assert len(rows) == len(texts)
    for row in rows:
        n_words, n_hit, found = expected(texts[row.doc_id], items)
        r = report[row.doc_id]
        assert (row.n_words, row["items"]) == (n_words, found)
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, n_hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (n_hit > 0) == (row.doc_id not in kept)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_random_texts(spark, block_bytes):
    pick = random.Random(2)
    def text(size, vocabulary):
        return " ".join(pick.choice("ab é ccc Dd 1 ee f".split()[:vocabulary]) for _ in range(size))
    items = [(i, text(pick.choice([0, 1, 4, 9, 10, 11, 30]), 7)) for i in range(12)] + [(None, text(12, 7)), (3, None)]
    texts = [text(pick.randrange(60), 7) for _ in range(60)]
    texts += [f"{texts[i]}, {(items[i % 12][1] or '').upper()}! {texts[i]}" for i in range(30)]
    texts += [None, "", "...", "a " * 3000]
    compare(spark, texts, items, block_bytes=block_bytes)


def test_empty_benchmark(spark):
    compare(spark, ["a b c", None], [])


def test_repetitive_text_stays_within_memory():
    """Made-up text of one word, against an item of the same word: every window of
    one matches every window of the other."""
    index = decontamination.BenchmarkIndex(["1"], ["0 " * 200])
    tracemalloc.start()
    found, _ = index.occurrences(pa.array(["0 " * 20_000, "1 0"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [x.tolist() for x in found] == [[0], [20_000], [0]]
    assert peak < 400 << 20


def colliding_words():
    """Two words of 2,048 letters whose polynomial hashes modulo 2 ** 64 agree."""
    letters = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    return letters, letters.translate(str.maketrans("ab", "ba"))


def test_long_words_are_told_apart(spark):
    one, other = colliding_words()
    compare(spark, [one, other, f"x {other} y"], [(1, one)])
