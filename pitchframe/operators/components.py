"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the two-column ``links``: the
    component is its least node. Null ends link nothing.

    Alternating large-star and small-star steps: each node's neighbours are
    hung from the least of them, first the larger ones, then the smaller. Paths
    shrink by half or more a round, so a chain of n links takes about log n
    rounds, and no round makes more links than nodes plus links. A node with
    very many neighbours costs a partial aggregate and a join, never one group
    held in a task. Each round is written to the shared folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = _state(links)
    while state[0]:
        near = links.toDF("u", "v").unionByName(links.toDF("v", "u"))
        lowest = near.groupBy("u").agg(F.min(F.least("u", "v")).alias("least"))
        large = near.where("v > u").join(lowest, "u").select(F.col("v").alias("node"), "least").distinct()
        below = large.groupBy("node").agg(F.min("least").alias("lowest"))
        small = (large.join(below, "node").where("least <> lowest")
                 .select(F.col("least").alias("node"), F.col("lowest").alias("least")))
        before_round = links
        links = materialize(small.unionByName(below.toDF("node", "least")).distinct())
        discard(before_round)
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("least").alias("node"), "least").distinct()
    return links.unionByName(roots).toDF("node", "component")


def _state(links: DataFrame) -> tuple:
    """Count and checksum, which tell whether a round changed any link."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "least"))).first())
