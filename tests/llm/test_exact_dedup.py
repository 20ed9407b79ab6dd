"""Copies by Grace hashing against a plain dictionary of texts."""

import hashlib
import random
import tracemalloc

from pitchframe.llm import exact_dedup

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(ASCII_LOWER), []).append(doc_id)
    return groups


def check(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, keep_id string")
    found = exact_dedup.find_copies(docs.repartition(5), **options).collect()
    groups = expected(rows)
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in found:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id


def test_odd_rows(spark):
    check(spark, [(1, "A b"), (2, "a B"), (3, None), (4, ""), (5, "É"), (6, "é"), (6, "é"), (None, "a b"),
                  (None, "alone"), (7, " a b"), (8, "x" * 100_000), (9, "X" * 100_000)])


def test_large_group_and_spilled_buckets(spark):
    pick = random.Random(1)
    rows = [(i, "same" if i % 3 == 0 else f"text {pick.randrange(400)}") for i in range(3000)]
    check(spark, rows, memory=60_000)


def test_spill_keeps_every_entry():
    entries = [exact_dedup.Entry(h << 60 | h, i, i, (True, i, i), 1, b"%d" % h) for i in range(50) for h in range(16)]
    groups = list(exact_dedup.grace_groups(entries, memory=2000))
    assert sorted(len(g) for g in groups) == [50] * 16
    assert all(len({e.content for e in g}) == 1 for g in groups)


def test_equal_hashes_are_told_apart():
    table = exact_dedup.ContentTable()
    assert [table.number(7, c) for c in (b"a", b"b", b"a")] == [0, 1, 0]


def test_drop_copies_keeps_the_columns(spark):
    docs = spark.createDataFrame([(1, "a", "p"), (2, "A", "q"), (2, "A", "q"), (3, None, None), (None, "", "r")],
                                 "doc_id long, text string, kept string")
    left = exact_dedup.drop_copies(docs)
    assert left.schema == docs.schema
    assert sorted((r.doc_id, r.kept) for r in left.collect()) == [(2, "q"), (3, None)]


def test_empty_table(spark):
    assert exact_dedup.find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_short_texts_stay_within_memory():
    """Many made-up texts of a few letters cost more than their letters."""
    memory = 8 << 20
    entries = (exact_dedup.Entry(hash(str(i)) & (1 << 64) - 1, i, i, (True, i, i), 1, b"%d" % i) for i in range(100_000))
    tracemalloc.start()
    count = sum(len(group) for group in exact_dedup.grace_groups(entries, memory))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 100_000 and peak < 1.5 * memory
