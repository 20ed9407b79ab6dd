"""Mixing of sources, compared with a plain version."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm import mixing, queries
from pitchframe.llm.rows import numbered

SCHEMA = "doc_id long, text string, source string, lang string"


def plain_targets(sizes, weights, total, most):
    """Clamp the sources above their limit until there is none."""
    limits, clamped = {s: n * most for s, n in sizes.items()}, set()
    while True:
        left = total - sum(limits[s] for s in clamped)
        free = sum(w for s, w in weights.items() if s not in clamped)
        targets = {s: limits[s] if s in clamped else left * weights[s] / free for s in sizes}
        above = {s for s in sizes if s not in clamped and targets[s] > limits[s]}
        if not above:
            return targets
        clamped |= above


def documents(spark, rows):
    return spark.createDataFrame([(i, text, source, "en") for i, (text, source) in enumerate(rows)], SCHEMA)


def test_mix_meets_targets(spark, tmp_path):
    sizes = {"a": 4000, "b": 900, "c": 50, "é": 2500, "z": 1200, None: 300}
    rows = [("word " * (n := 1 + i % 17), source) for source, size in sizes.items() for i in range(size // 9)]
    rows += [(None, "a"), ("", "b"), (" \t\n", "empty"), ("one word", "é")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.source_mix(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    size, taken = {}, {}
    for r in found:
        text, source = rows[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert r.size == 0 or r.taken in (0, r.size, 2 * r.size)
        size[source] = size.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
    weights = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), (5, 2, 1) * 3))
    targets = plain_targets(size, weights, 1.5 * sum(size.values()), 2)
    for r in found:
        source = rows[r.doc_id][1]
        assert r.source_size == size[source] and r.target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 9 for s in size)
    assert sorted(found) == sorted(queries.source_mix(spark, str(tmp_path)).collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.sampled_from([0.5, 1.0, 7.25, 1000.0])), min_size=1, max_size=8),
       st.floats(0, 3), st.sampled_from([1.0, 2.0, 2.5]))
def test_water_filling(spark, sources, share, most):
    sizes, weights = ({i: s[k] for i, s in enumerate(sources)} for k in (0, 1))
    frame = spark.createDataFrame([(str(i), *s) for i, s in enumerate(sources)],
                                  "source string, source_size long, weight double")
    total = share * sum(sizes.values())
    found = {int(r.source): r.target for r in mixing.fill_targets(frame, total, most).collect()}
    if total >= most * sum(sizes.values()):
        assert found == {i: most * n for i, n in sizes.items()}
    else:
        assert found == pytest.approx(plain_targets(sizes, weights, total, most), rel=1e-6, abs=1e-3)


def test_mixed_documents_keep_their_columns(spark):
    """Repeated rows, a source without weight and columns with the operator's own names."""
    docs = documents(spark, [("a b c", "s"), ("d e f", "s"), ("g h i", "t"), (None, None)])
    docs = docs.unionByName(docs.where("doc_id = 0")).selectExpr("*", "'x' size", "'y' `key`", "'z' target", "1 whole")
    weights = spark.createDataFrame([("s", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_documents(docs, weights, share=2.0, most_epochs=2)
    assert mixed.schema == docs.schema
    assert sorted(r.doc_id for r in mixed.collect()) == [0, 0, 0, 0, 1, 1]
    assert mixing.mix_documents(docs.limit(0), weights).count() == 0


def test_numbers_follow_the_order(spark):
    names = [f"{i * 7919 % 1000:03}" for i in range(1000)]
    rows = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    found = {r.number: r.name for r in numbered(rows, "name").collect()}
    assert found == dict(enumerate([*sorted(names), None]))
