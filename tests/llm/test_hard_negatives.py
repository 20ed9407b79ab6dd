"""Hard negatives, compared with a search of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe.llm import hard_negatives
from pitchframe.llm.hard_negatives import make_buckets, mine_hard_negatives, whole_components

SCHEMA = "vec_id long, label int, vector array<long>"


def plain_triples(rows, anchors, low=80, high=100):
    def dot(a, b):
        return sum(x * y for x, y in zip(a, b))

    rows = [r for r in rows if None not in r]
    found = []
    for anchor, label, vector in rows:
        if anchor in anchors:
            scored = sorted((-dot(vector, v), i, own) for i, own, v in rows if i != anchor)
            for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and low * -positive <= 100 * -s[0] <= high * -positive]
                found += [(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits[:5], 1)]
    return sorted(found)


def vectors(seed, count, width, spread):
    """Made-up vectors around a few centres, of very different lengths."""
    random = np.random.default_rng(seed)
    centres = random.normal(0, 60, (6, width))
    return [(i, int(random.integers(3)), np.floor((centres[i % 6] + random.normal(0, spread, width))
                                                   * random.choice([1, 1, 1, 0.1, 4])).astype(int).tolist())
            for i in range(count)]


@pytest.mark.parametrize("spread", [3, 40])
def test_equals_search_of_all_rows(spark, monkeypatch, spread):
    """Several chunks, buckets and blocks of anchors; null values, equal and zero
    vectors, a label with one row, a shorter vector."""
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 8 * 12 * 20)
    rows = vectors(1, 900, 12, spread)
    rows += [(1000 + i, i % 2, rows[5][2]) for i in range(60)] + [(1100 + i, 1, [0] * 12) for i in range(9)]
    rows += [(1200, None, [1] * 12), (1201, 1, None), (1300, 77, [9] * 12), (1301, 2, [500, 300])]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == plain_triples(rows, range(0, 2000, 20))


def test_products_beyond_floating_point(spark):
    """Whole numbers whose products pass 53 bits."""
    rows = [(i, i % 2, [1_000_000_007 + i, 1_000_000_009 - 2 * i, i]) for i in range(40)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 3)
    assert sorted(map(tuple, found.collect())) == plain_triples(rows, range(3))


def test_pruning_leaves_few_candidates():
    """All rows that reach the score are candidates, and few others."""
    rows = vectors(2, 3000, 24, 4)
    ids, labels, table = (np.array(column) for column in zip(*rows))
    checked = reached = 0
    for bucket in make_buckets(ids, labels, table.astype(float), 500):
        for anchor in table[:40].astype(float):
            length = float(np.linalg.norm(anchor))
            least = 0.95 * length * bucket.longest
            own = bucket.candidates(anchor / length, length, least)
            own = np.zeros(0, int) if own is None else np.arange(len(bucket.ids))[own]
            good = np.flatnonzero(bucket.vectors @ anchor >= least)
            assert {*good} <= {*own}
            checked, reached = checked + len(own), reached + len(good)
    assert reached and checked < 40 * 3000 / 3


def test_components_and_empty_tables(spark):
    rows = spark.createDataFrame([([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf")],), ([None, 1.0],), (None,), ([],)],
                                 "embedding array<float>")
    found = [r[0] for r in rows.select(whole_components(F.col("embedding"), 256)).collect()]
    assert found == [[128, -1], None, None, None, None, []]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [1]), (2, 1, [])], SCHEMA), F.lit(True)).collect() == []
