"""Mixing sources to target weights by capped water-filling.

Every source asks for a share of the mix by its weight. A source is repeated
``MOST_EPOCHS`` times at most: one that would need more is clamped there, and
what it leaves goes to the others by weight, until none is above its limit.

A target of 1.3 times a source's size is met by every document once and a
seeded sample of documents with three tenths of the words once more. Documents
are sampled by a hash of their id and text. The hash below which they are taken
is found from sums over ranges of hashes, so the sample misses its target by no
more than part of one document, no source is ever held in one task, and a rerun
takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.session import materialize

MOST_EPOCHS = 2
WORD = r"[^\x20\x09-\x0D]+"
# Each source's hashes are summed in 2 ** 16 ranges, then one range by itself.
RANGE_BITS = 48
# Sums have to be the same in any order of the rows.
_EXACT = "decimal(38,12)"


def sample_key(seed: int) -> Column:
    """A document's place in the order in which samples are taken. Rows that
    repeat both id and text share it, and are taken or left together."""
    return F.xxhash64(F.lit(seed), "doc_id", F.coalesce("text", F.lit("")))


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, key`` for every row, computed once. The size is the
    number of words; null and empty texts have none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(docs.select("doc_id", "source", size.alias("size"), sample_key(seed).alias("key")))


def fill_targets(sources: DataFrame, total: float, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with each one's ``target``.

    Targets go by weight and sum to ``total``, or to less if every source is at
    its limit. Sources without words or with a weight of 0 get 0.
    """
    limit, weight = F.col("source_size") * F.lit(float(most_epochs)), F.col("weight")
    left, free, clamped = total, sources.agg(F.sum(weight.cast(_EXACT))).first()[0], -1
    while True:
        level = F.lit(left / float(free) if free else 0.0)
        full = limit <= weight * level
        taken, rest, count = sources.agg(F.sum(F.when(full, limit).cast(_EXACT)), F.sum(F.when(~full, weight).cast(_EXACT)),
                                         F.count_if(full)).first()
        if count == clamped or not rest:
            return sources.withColumn("target", F.least(limit, weight * level))
        left, free, clamped = total - float(taken or 0), rest, count


def plan_mix(measured: DataFrame, weights: DataFrame, share: float, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """How to repeat each source so that the mix has ``share`` times the words of
    all documents: ``source, source_size, target, whole, last``. Its documents are
    taken ``whole`` times, and those with a key up to ``last`` once more.

    ``measured`` comes from :func:`measure`. ``weights`` has one row ``source,
    weight`` per source, null being a source too; one that it lacks is left out.
    """
    sums = materialize(measured.groupBy("source", F.shiftright("key", RANGE_BITS).alias("range"))
                       .agg(F.sum("size").alias("size")))
    sizes = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(_by_source(sizes, weights))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = fill_targets(sources, share * total, most_epochs).drop("weight")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = materialize(targets.withColumn("whole", whole)
                          .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")))
    # The range of keys in which the sample ends, then the last key in it.
    before = _sum_before(sums, "range")
    ends = _by_source(before, targets).where((F.col("part") > 0) & (F.col("before") <= F.col("part"))
                                             & (F.col("part") < F.col("before") + F.col("size")))
    ends = materialize(ends.select("source", "range", (F.col("part") - F.col("before")).alias("inside")))
    keys = _by_source(measured, ends).where(F.shiftright("key", RANGE_BITS) == F.col("range"))
    keys = keys.groupBy("source", "range", "inside", "key").agg(F.sum("size").alias("size"))
    taken = F.col("before") + F.col("size") / 2 <= F.col("inside")
    below = F.try_subtract(F.shiftleft(F.col("range"), RANGE_BITS), F.lit(1))
    last = _sum_before(keys, "key").groupBy("source").agg(F.coalesce(F.max(F.when(taken, F.col("key"))), F.min(below))
                                                          .alias("last"))
    return materialize(_by_source(targets, last, "left").select("source", "source_size", "target", "whole", "last"))


def _sum_before(rows: DataFrame, order: str) -> DataFrame:
    """Each row's sum of the sizes before it in its source. A source has 65,536
    ranges at most, and a range one in 65,536 of its keys."""
    earlier = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))


def _by_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Joined on the source, null included. Spark broadcasts the sources if they
    are few enough, and splits large sources otherwise."""
    other = sources.withColumnRenamed("source", "__source")
    return rows.join(other, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def copies() -> Column:
    """How often the mix has a document, from its key and its source's plan."""
    return (F.col("whole") + F.coalesce(F.col("key") <= F.col("last"), F.lit(False)).cast("long")).cast("long")


def mix_report(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every measured row:
    ``taken`` counts the words that the mix has of it, repeats included."""
    return _by_source(measured, plan).select("doc_id", "size", "source_size", "target",
                                             (F.col("size") * copies()).alias("taken"))


def mix_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_epochs: float = MOST_EPOCHS,
                  seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, all columns unchanged, each as often as
    the mix has it."""
    plan = plan_mix(measure(docs, seed), weights, share, most_epochs).select(
        F.col("source").alias("__source"), F.col("whole").alias("__whole"), F.col("last").alias("__last"))
    extra = F.coalesce(sample_key(seed) <= F.col("__last"), F.lit(False)).cast("long")
    times = F.array_repeat(F.lit(0), (F.col("__whole") + extra).cast("int"))
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__copy", F.explode(times)).drop("__source", "__whole", "__last", "__copy"))
