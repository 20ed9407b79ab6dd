"""Which groups of games went over or under more often than chance explains."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.operators.games import game_headers, starting_pitchers
from pitchframe.operators.lines import _FORM, _HOME_LINES, _TOTALS
from pitchframe.session import materialize

# Below this a probability counts as 0.
LEAST_P = 1e-12


def coin_tail(tosses: int, heads: int) -> float:
    """Twice the probability of at least so many heads, half of the tosses or more,
    with a fair coin; at most 1."""
    if 2 * heads <= tosses:
        return 1.0
    term = math.exp(math.lgamma(tosses + 1) - math.lgamma(heads + 1) - math.lgamma(tosses - heads + 1) - tosses * math.log(2))
    total, k = 0.0, heads
    # Terms shrink from here on; the rest is too small to count.
    while term > total * 1e-17 and k <= tosses:
        total += term
        term *= (tosses - k) / (k + 1)
        k += 1
    return 0.0 if 2 * total < LEAST_P else min(1.0, 2 * total)


def _p_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        games, most = batch.column("games").to_pylist(), batch.column("most").to_pylist()
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(coin_tail, games, most), pa.float64())],
                                         [*batch.schema.names, "p_value"])


def over_under_edges(current: DataFrame, totals: DataFrame) -> DataFrame:
    """Decided games by team, starter, month and line move: overs, their share, the
    probability of a split as uneven by chance, and ``q_value``, which allows for the
    number of groups (Benjamini and Hochberg).

    Groups with equal counts share a p-value, so it is computed and ranked once per
    distinct pair of counts, however many players there are."""
    starters = starting_pitchers(current).groupBy("game_pk").agg(*[
        F.max(F.when(F.col("side") == side, F.col("pitcher"))).cast("string").alias(f"{side}_starter") for side in ("home", "away")])
    games = (totals.where(F.col("result").isin("over", "under"))
             .join(game_headers(current).select("game_pk", "away_team"), "game_pk").join(starters, "game_pk", "left")
             .withColumn("month", F.month("game_date").cast("string"))
             .withColumn("line_move", F.when(F.col("close_ou") > F.col("open_ou"), "up")
                         .when(F.col("close_ou") < F.col("open_ou"), "down").when(F.col("open_ou").isNotNull(), "flat")))
    splits = ["home_team", "away_team", "month", "home_starter", "away_starter", "line_move"]
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).alias("split_value")) for s in splits])).alias("s")
    groups = materialize(games.select("result", each).where(F.col("s.split_value").isNotNull()).groupBy("s.split", "s.split_value")
                         .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("result") == "over").alias("overs"))
                         .withColumn("most", F.greatest("overs", F.col("games") - F.col("overs"))))
    counts = materialize(groups.groupBy("games", "most").agg(F.count(F.lit(1)).alias("groups"))
                         .mapInArrow(_p_values, "games long, most long, groups long, p_value double"))
    every = counts.agg(F.sum("groups")).first()[0] or 0
    as_low = F.sum("groups").over(Window.orderBy("p_value"))
    ranked = counts.withColumn("_q", F.col("p_value") * every / as_low)
    q_value = F.min("_q").over(Window.orderBy("p_value").rangeBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.select("games", "most", "p_value", q_value.alias("q_value"))
    return groups.join(ranked, ["games", "most"]).select(
        "split", "split_value", "games", "overs", (F.col("overs") / F.col("games")).alias("over_rate"), "p_value", "q_value")


# Reference SQL (DuckDB). Every toss is summed up, from logarithms of factorials.
OVER_UNDER_EDGES_SQL = f"""
WITH {_FORM}, {_HOME_LINES}, {_TOTALS},
g AS (SELECT gt.*, away_team, hs.pitcher AS hp, a.pitcher AS ap FROM gt JOIN hdr USING (game_pk)
      LEFT JOIN st hs ON hs.game_pk = gt.game_pk AND hs.side = 'home' LEFT JOIN st a ON a.game_pk = gt.game_pk AND a.side = 'away'
      WHERE result IN ('over', 'under')),
s AS (SELECT 'home_team' AS split, home_team AS split_value, result FROM g UNION ALL SELECT 'away_team', away_team, result FROM g
      UNION ALL SELECT 'month', CAST(month(game_date) AS VARCHAR), result FROM g
      UNION ALL SELECT 'home_starter', CAST(hp AS VARCHAR), result FROM g UNION ALL SELECT 'away_starter', CAST(ap AS VARCHAR), result FROM g
      UNION ALL SELECT 'line_move', CASE WHEN close_ou > open_ou THEN 'up' WHEN close_ou < open_ou THEN 'down'
                                         WHEN close_ou = open_ou THEN 'flat' END, result FROM g),
c AS (SELECT split, split_value, count(*) AS games, count(*) FILTER (WHERE result = 'over') AS overs
      FROM s WHERE split_value IS NOT NULL GROUP BY ALL),
p AS (SELECT *, least(1, 2 * list_sum([exp(lgamma(games + 1) - lgamma(k + 1) - lgamma(games - k + 1) - games * ln(2))
                                       for k in range(greatest(overs, games - overs), games + 1)])) AS pv FROM c),
z AS (SELECT *, CASE WHEN pv < 1e-12 THEN 0 ELSE round(pv, 12) END AS p_value FROM p),
bh AS (SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS q FROM z)
SELECT split, split_value, games, overs, overs / games AS over_rate, p_value,
       min(q) OVER (ORDER BY p_value RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q_value FROM bh
"""
