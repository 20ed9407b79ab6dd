"""Shards are even, gapless and whole."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from pitchframe.llm import sharding


def check(spark, rows, shards, slack):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, shard string")
    found = sharding.assign_shards(docs.repartition(4), shards).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in found) == sorted(
        (str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    slots, sizes = {}, {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert all(0 <= s < shards and sorted(x) == list(range(len(x))) for s, x in slots.items())
    even = sum(sizes.values()) / shards
    assert all(abs(sizes.get(s, 0) - even) <= slack for s in range(shards))
    return found


def test_even_shards_keep_copies_together(spark):
    pick = random.Random(8)
    rows = [(i, f"{i % 1900} " + "é" * (i % 1900 % 90)) for i in range(2000)]
    pick.shuffle(rows)
    found = check(spark, rows, 4, 600)
    homes = {}
    for r in found:
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_one_text_fills_most_shards(spark):
    rows = [(i, "same text" if i % 3 else f"other {i}") for i in range(3000)] + [(None, None), (5, ""), (5, "")]
    check(spark, rows, 10, 100)


def test_few_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [(r.shard, r.slot) for r in sharding.assign_shards(docs).collect()] == [(0, 0)]
    assert sharding.assign_shards(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [50])
def test_written_shards_hold_every_row(spark, tmp_path, count):
    docs = spark.range(count).select((F.col("id") % 40).alias("doc_id"), F.lit("text").alias("text"), F.lit(1).alias("size"))
    sharding.write_shards(docs, f"{tmp_path}/shards", 3)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.select("__shard").distinct().count() == 3
    assert sorted(back.drop("__shard").collect()) == sorted(docs.collect())


def test_groups_that_fit_a_shard_stay_whole(spark):
    """Made-up copies: one group exceeds a shard, some fill most of one, many are small."""
    sizes = [900, 250, 240, 200, 60, 55, 50, 40, *[7] * 60, *[1] * 800]
    pick = random.Random(3)
    rows = [text for i, n in enumerate(sizes) for text in [f"text {i:05}"] * n]
    pick.shuffle(rows)
    found = check(spark, [*enumerate(rows)], 10, 300)
    homes = {}
    for r in found:
        homes.setdefault(rows[r.doc_id], set()).add(r.shard)
    assert [i for i in range(len(sizes)) if len(homes[f"text {i:05}"]) > 1] == [0]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_placed_groups_leave_even_room(shards):
    """Placement against a plain version: the largest group first, each on the emptiest shard."""
    pick = random.Random(shards)
    total = 1_000_000
    groups = [(key, pick.randrange(1, total // shards // 3 + 2), pick.randrange(1, 9), 0) for key in range(2 * shards)]
    placed = sharding.place_groups(groups, total, shards)
    filled, taken = [0] * shards, [0] * shards
    for key, size, count, _ in sorted(groups, key=lambda g: (-g[1], g[0])):
        home = filled.index(min(filled))
        assert (placed.shards[key], placed.slots[key]) == (home, taken[home])
        filled[home] += size
        taken[home] += count
    room = [b - a for a, b in zip([0, *placed.bounds], placed.bounds)]
    assert sum(room) == pytest.approx(total - sum(filled))
    level = max(filled[i] + room[i] for i in range(shards) if room[i] > 0)
    assert all(filled[i] + room[i] == pytest.approx(max(level, filled[i])) for i in range(shards))
