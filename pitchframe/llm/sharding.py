"""Even shards by sampled splitters.

Rows are put in the order of a key, the hash of their text by default: shards
then hold a fair mixture of the corpus, and copies of a text lie side by side. A
sample of keys, in which a row's chance grows with its size, gives the quantiles
at which the order is cut into ranges of about equal bytes. A range that still
holds too much, because very many rows share a key, is subdivided by row number.

Copies of a text share a shard unless they exceed it. Groups that take up a good
part of a shard are placed first, the largest ones before the others, each on the
emptiest shard. Ranges are measured exactly, and the rest of the order is cut where
the running sum of sizes has filled each shard up. Only sizes and keys are moved,
never texts, and no task holds more than one range.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.session import materialize

SHARDS = 40
# What a row takes up besides its text.
ROW_BYTES = 16
# Ranges per shard at least, and bytes of a range at most.
SHARD_RANGES = 8
RANGE_BYTES = 1 << 30
# Sampled keys per range.
RANGE_SAMPLE = 32
# Groups of copies that take up more than this part of a shard are placed first.
# There are no more than SHARDS / GROUP_SHARE of them.
GROUP_SHARE = 0.01

Splitters = list[tuple[int, int]]


class Groups(NamedTuple):
    """Large groups in the order of their keys: each one's shard, its first slot
    there, and its first place in the order of all rows. ``bytes_before`` and
    ``rows_before`` sum up the groups before each place in the list. The rest of the
    order ends in shard i where its running size reaches ``bounds[i]``; ``taken``
    has the slots that groups take up in every shard."""
    keys: np.ndarray
    shards: np.ndarray
    slots: np.ndarray
    first: np.ndarray
    bytes_before: np.ndarray
    rows_before: np.ndarray
    bounds: np.ndarray
    taken: np.ndarray


def place_groups(groups: list[tuple[int, int, int, int]], total: int, shards: int) -> Groups:
    """Place ``groups`` (key, bytes, rows, first place), each of which fits a shard."""
    keys, sizes, counts, first = np.array(sorted(groups), np.int64).reshape(-1, 4).T
    homes, slots = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    filled, taken = np.zeros(shards), np.zeros(shards, np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        home = int(np.argmin(filled))
        homes[i], slots[i] = home, taken[home]
        filled[home] += sizes[i]
        taken[home] += counts[i]
    # The level to which the rest fills all shards that are not above it already.
    low = np.sort(filled)
    levels = (total - sizes.sum() + np.cumsum(low)) / np.arange(1, shards + 1)
    level = levels[np.flatnonzero(levels >= low)[-1]]
    return Groups(keys, homes, slots, first, np.concatenate([[0], np.cumsum(sizes)]),
                  np.concatenate([[0], np.cumsum(counts)]), np.cumsum(np.maximum(0, level - filled)), taken)


def _sampled(rows: DataFrame, total: int, count: int) -> Splitters:
    """About ``count`` (key, row) pairs, each drawn with a chance that is
    proportional to its size."""
    chance = F.col("size") * (count / max(1, total))
    return sorted(map(tuple, rows.where(F.rand(7) < chance).select("key", "row").collect()))


def _range_numbers(rows: DataFrame, splitters: Splitters) -> DataFrame:
    """``rows`` with ``range``: the number of splitters at or before (key, row)."""
    keys, numbers = (np.array(x, np.int64) for x in (zip(*splitters) if splitters else ([], [])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, row = batch.column("key").to_numpy(), batch.column("row").to_numpy()
            found, end = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            for split in np.unique(key[end > found]):
                own = key == split
                a, b = np.searchsorted(keys, [split, split + 1]) if split < np.iinfo(np.int64).max else (
                    np.searchsorted(keys, split), len(keys))
                found[own] = a + np.searchsorted(numbers[a:b], row[own], "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "range"])

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{schema}, range long")


def _measured(rows: DataFrame, total: int, shards: int) -> tuple[DataFrame, list]:
    """``rows`` with their range, and each range's number, bytes and rows."""
    limit = min(RANGE_BYTES, -(-total // (shards * SHARD_RANGES)))
    wanted = -(-total // limit)
    # Every so-manieth sampled key is a quantile; a key's first row begins its range.
    lowest = np.iinfo(np.int64).min
    splitters = sorted({(key, lowest) for key, _ in _sampled(rows, total, wanted * RANGE_SAMPLE)[::RANGE_SAMPLE]})
    while True:
        placed = _range_numbers(rows, splitters)
        ranges = sorted(placed.groupBy("range").agg(F.sum("size"), F.count(F.lit(1))).collect())
        overfull = {r[0]: r[1] for r in ranges if r[1] > 4 * limit and r[2] > 1}
        size = sum(overfull.values())
        inside = placed.where(F.col("range").isin([*overfull]))
        more = _sampled(inside, size, RANGE_SAMPLE * -(-size // limit)) if size else []
        subdivided = sorted({*splitters, *more[::RANGE_SAMPLE]})
        if subdivided == splitters:
            return placed, ranges
        splitters = subdivided


def place_rows(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` (``key``, the distinct ``row``, ``size`` and any others) with
    ``shard`` and ``slot``, the row's place in its shard, gapless from 0."""
    rows = materialize(rows)
    spark, total = rows.sparkSession, rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    if not total:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).limit(0)
    placed, ranges = _measured(rows, total, shards)
    sizes, counts = np.array([r[1] for r in ranges]), np.array([r[2] for r in ranges])
    before = spark.createDataFrame(
        list(zip([r[0] for r in ranges], (np.cumsum(sizes) - sizes).tolist(), (np.cumsum(counts) - counts).tolist())),
        "range long, bytes_before long, rows_before long")
    inside, group = Window.partitionBy("range").orderBy("key", "row"), Window.partitionBy("range", "key")
    ordered = materialize(placed.join(F.broadcast(before), "range")
                          .withColumn("begin", F.col("bytes_before") + F.sum("size").over(inside) - F.col("size"))
                          .withColumn("rank", F.col("rows_before") + F.row_number().over(inside) - 1)
                          .withColumn("group_begin", F.min("begin").over(group))
                          .select(*rows.columns, "begin", "rank", "group_begin"))
    share = total / shards
    groups = (ordered.groupBy("key").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)), F.min("rank"))
              .where((F.col("bytes") > GROUP_SHARE * share) & (F.col("bytes") <= share)).collect())
    large = place_groups([tuple(g) for g in groups], total, shards)
    cut = materialize(_cut(ordered, large, share).select(*rows.columns, "shard", "slot", "grouped"))
    first = cut.where(~F.col("grouped")).groupBy("shard").agg(F.min("slot").alias("first"))
    taken = spark.createDataFrame([*enumerate(large.taken.tolist())], "shard int, taken long").join(first, "shard", "left")
    slot = F.when(F.col("grouped"), F.col("slot")).otherwise(F.col("slot") - F.col("first") + F.col("taken"))
    return cut.join(F.broadcast(taken), "shard").select(*rows.columns, "shard", slot.alias("slot"))


def _cut(ordered: DataFrame, large: Groups, share: float) -> DataFrame:
    """The shard of every row. ``slot`` is final for rows of large groups, else the
    row's place among all other rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, begin, rank, group_begin = (batch.column(c).to_numpy() for c in ("key", "begin", "rank", "group_begin"))
            at = np.searchsorted(large.keys, key)
            grouped = np.zeros(len(key), bool)
            if len(large.keys):
                grouped = large.keys[np.minimum(at, len(large.keys) - 1)] == key
            own = np.where(grouped, at, 0)
            # Copies go where the first of them does, unless they exceed a shard.
            begin = np.where(begin - group_begin < share * GROUP_SHARE, group_begin, begin) - large.bytes_before[at]
            shard = np.minimum(np.searchsorted(large.bounds, begin, "right"), len(large.bounds) - 1)
            slot = rank - large.rows_before[at]
            if len(large.keys):
                shard = np.where(grouped, large.shards[own], shard)
                slot = np.where(grouped, large.slots[own] + rank - large.first[own], slot)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32()), pa.array(slot), pa.array(grouped)],
                                             [*batch.schema.names, "shard", "slot", "grouped"])

    schema = ", ".join(f"{name} {kind}" for name, kind in ordered.dtypes)
    return ordered.mapInArrow(run, f"{schema}, shard int, slot long, grouped boolean")


def _sized(docs: DataFrame, key: Column | None) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       (F.xxhash64(text) if key is None else key).cast("long").alias("key"),
                       F.monotonically_increasing_id().alias("row"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: Column | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row, in shards of
    nearly equal bytes.

    A null text has no bytes beyond the row's own. Repeated rows are placed each
    by itself. Copies of a text share a shard unless they exceed it.
    ``key`` is a long column without nulls that replaces the text's hash.
    """
    return place_rows(_sized(docs, key), shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` to the new folder ``path``, one subfolder per shard."""
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    text = F.coalesce("text", F.lit(""))
    sized = numbered.select(F.xxhash64(text).alias("key"), F.col("__row").alias("row"),
                            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"))
    placed = place_rows(sized, shards).select(F.col("row").alias("__row"), F.col("shard").alias("__shard"))
    numbered.join(placed, "__row").drop("__row").write.partitionBy("__shard").parquet(path)
