"""Hard negatives for contrastive training, found by coordinate pruning.

An anchor's positives are the rows of its label with the largest inner products.
Its hard negatives have another label and score nearly as much as a positive.

Rows are searched in buckets of similar length, longest first. A bucket keeps a
sorted list of every coordinate of its vectors, scaled to length one. A row can
reach a score only if its length allows it, and if its value in each coordinate
lies in a range that follows from the anchor's value there. The ranges of the
anchor's largest coordinates are cut out of their lists, the candidates that lie
in all of them are verified exactly, and what they score raises the bar for the
next bucket.

Anchors are broadcast in blocks of bounded size, and every block meets all rows
where they are. Only an anchor's few best rows leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.session import materialize

POSITIVES = 5
NEGATIVES = 5
# Percent of a positive's score that its negatives have, at least and at most.
RANGE_PERCENT = (80, 100)
# Anchors' components that are broadcast at once, by their bytes.
ANCHOR_BYTES = 16 << 20
# Rows that a task searches at once, and rows per bucket.
CHUNK_ROWS = 8192
BUCKET_ROWS = 2048
# Coordinates whose ranges are intersected.
FOCUS = 6
# If even the shortest range has this part of a bucket, all of it is verified.
WIDE = 0.75
# Room for rounding in comparisons that only prune.
SLACK = 1e-9

FOUND = "anchor_id long, place int, other_id long, score long"


class Bucket(NamedTuple):
    """Rows of similar length. ``order`` and ``values`` have one sorted list per
    coordinate of ``units``, the vectors scaled to length one."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    longest: float
    units: np.ndarray
    order: np.ndarray
    values: np.ndarray

    def candidates(self, unit: np.ndarray, length: float, least: float) -> np.ndarray | slice | None:
        """Rows whose inner product with the anchor can be ``least`` or more; None
        if there are none. The anchor is given as its direction and length."""
        if least <= 0:
            return slice(None)
        reach = self.longest * length
        if reach * (1 + SLACK) < least:
            return None
        # Two directions whose angle is `apart` at most differ no more in any coordinate's angle.
        apart = np.arccos(min(1.0, least / reach))
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        angle = np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(np.pi, angle + apart)) - SLACK
        high = np.cos(np.maximum(0, angle - apart)) + SLACK
        begin, end = np.array([(np.searchsorted(self.values[f], a), np.searchsorted(self.values[f], b, "right"))
                               for f, a, b in zip(focus, low, high)]).T
        first = int(np.argmin(end - begin))
        if end[first] - begin[first] > WIDE * len(self.ids):
            return slice(None)
        rows = self.order[focus[first], begin[first]:end[first]]
        for f, a, b in zip(focus, low, high):
            rows = rows[(self.units[rows, f] >= a) & (self.units[rows, f] <= b)]
        return rows


def make_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, size: int = BUCKET_ROWS) -> Iterator[Bucket]:
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    by_length = np.argsort(-lengths, kind="stable")
    for begin in range(0, len(ids), size):
        own = by_length[begin:begin + size]
        units = vectors[own] / np.maximum(lengths[own], SLACK)[:, None]
        order = np.argsort(units, 0).T
        yield Bucket(ids[own], labels[own], vectors[own], float(lengths[own[0]]), units, order,
                     np.take_along_axis(units.T, order, 1))


class Anchor:
    """The rows found for one anchor so far. For each range of scores, from
    ``low`` to ``high``, the ``most`` best rows are wanted, ties by id."""

    def __init__(self, anchor_id: int, label: int, vector: np.ndarray, ranges: list[tuple[float, float]], most: int,
                 same_label: bool):
        self.id, self.label, self.vector, self.ranges, self.most, self.same = (
            anchor_id, label, vector, ranges, most, same_label)
        self.length = float(np.sqrt((vector.astype(float) ** 2).sum()))
        self.unit = vector / max(self.length, SLACK)
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = min((low for low, _ in ranges), default=np.inf)

    def places(self) -> list[slice]:
        """Where the rows of each range lie in the sorted scores."""
        down = -self.scores
        found = []
        for low, high in self.ranges:
            begin, end = np.searchsorted(down, -high), np.searchsorted(down, -low, "right")
            found.append(slice(int(begin), int(min(end, begin + self.most))))
        return found

    def search(self, bucket: Bucket) -> None:
        rows = bucket.candidates(self.unit, self.length, self.least)
        if rows is None:
            return
        scores = bucket.vectors[rows] @ self.vector
        fits = (scores >= self.least) & ((bucket.labels[rows] == self.label) == self.same) & (bucket.ids[rows] != self.id)
        if not fits.any():
            return
        scores = np.concatenate([self.scores, scores[fits].astype(np.int64)])
        ids = np.concatenate([self.ids, bucket.ids[rows][fits]])
        order = np.lexsort([ids, -scores])
        self.scores, self.ids = scores[order], ids[order]
        places = self.places()
        kept = np.zeros(len(order), bool)
        for place in places:
            kept[place] = True
        # A range that is full takes nothing below its last row.
        self.least = min(self.scores[p.stop - 1] if p.stop - p.start == self.most else low
                         for p, (low, _) in zip(places, self.ranges))
        self.scores, self.ids = self.scores[kept], self.ids[kept]


def _matrix(lists: pa.Array, width: int, kind: type) -> np.ndarray:
    """One row per list, filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    made = np.zeros((len(sizes), width), kind)
    made[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return made


def _search(rows: DataFrame, anchors: Broadcast, width: int, most: int, same_label: bool) -> DataFrame:
    """For every anchor (``id, label, vector, ranges``) and range its ``most`` best rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, given = anchors.value
        own = [Anchor(*anchor, most, same_label) for anchor in given]
        waiting: list[pa.RecordBatch] = []

        def search() -> None:
            chunk = pa.Table.from_batches(waiting).combine_chunks()
            ids, labels = (chunk.column(c).to_numpy() for c in ("vec_id", "label"))
            for bucket in make_buckets(ids, labels, _matrix(chunk.column("vector").chunk(0), width, kind)):
                for anchor in own:
                    anchor.search(bucket)
            waiting.clear()

        for batch in batches:
            for begin in range(0, batch.num_rows, CHUNK_ROWS):
                waiting.append(batch.slice(begin, CHUNK_ROWS))
                if sum(part.num_rows for part in waiting) >= CHUNK_ROWS:
                    search()
        if waiting:
            search()
        for anchor in own:
            for place, where in enumerate(anchor.places()):
                size = where.stop - where.start
                if size > 0:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([anchor.id] * size, pa.int64()), pa.array([place] * size, pa.int32()),
                         pa.array(anchor.ids[where], pa.int64()), pa.array(anchor.scores[where], pa.int64())],
                        ["anchor_id", "place", "other_id", "score"])

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return (rows.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null if the vector is null or has a
    component that is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        range_percent: tuple[int, int] = RANGE_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``
    for every anchor, each of its positives, and the positive's negatives.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers
    (:func:`whole_components`) whose inner products fit 64 bits. Rows in which any of
    these is null take no part. A shorter vector counts as filled up with zeros.
    Positives are the best other rows of the anchor's label; negatives are the best
    rows of another label whose score has ``range_percent`` of the positive's, from
    rank 1. Equal scores are ordered by id. A repeated row counts as often as it is
    there, but a repeated anchor once. A positive with a negative score has no
    negatives, as no number lies between 100 and 80 percent of it.
    """
    rows = materialize(rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
                       .select("vec_id", F.col("label").cast("long").alias("label"), "vector"))
    spark = rows.sparkSession
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    # Sums of products stay exact in floating point as long as they fit its 53 bits.
    kind = np.float64 if (longest or 0) < 1 << 53 else np.int64
    anchors = rows.where(is_anchor).dropDuplicates(["vec_id"])
    blocks = -(-anchors.count() * 8 * max(1, width or 1) // ANCHOR_BYTES)
    low, high = range_percent
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                      "negative_score long")
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        given = [*zip(own.column("vec_id").to_pylist(), own.column("label").to_pylist(),
                      _matrix(own.column("vector").chunk(0), width, kind))]
        anywhere = (-np.inf, np.inf)
        shared = spark.sparkContext.broadcast((kind, [(*anchor, [anywhere]) for anchor in given]))
        best: dict[int, list] = {}
        # At most `positives` rows per anchor of the block.
        for r in _search(rows, shared, width, positives, same_label=True).orderBy("anchor_id", "rank").collect():
            best.setdefault(r["anchor_id"], []).append((r["other_id"], r["score"]))
        shared.destroy()
        shared = spark.sparkContext.broadcast((kind, [
            (*anchor, [(-(-low * score // 100), high * score // 100) for _, score in best[anchor[0]]])
            for anchor in given if anchor[0] in best]))
        places = spark.createDataFrame([(anchor, place, *positive) for anchor, own in best.items()
                                        for place, positive in enumerate(own)],
                                       "anchor_id long, place int, positive_id long, positive_score long")
        mined = _search(rows, shared, width, negatives, same_label=False).join(places, ["anchor_id", "place"])
        found = found.unionByName(materialize(mined.select(
            "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))))
        shared.destroy()
    return found
