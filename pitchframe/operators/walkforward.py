"""Walk-forward estimates of the over: each month's games are scored by what
earlier months taught, before the game and after every half-inning.

All that a month teaches is a handful of sums. They add up, so a month's model comes
from the running totals of the months before it, and no month is fitted from its
games anew. Only these sums, a few thousand numbers a year, reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.operators.games import HEADER_COLUMNS
from pitchframe.operators.trailing import SLOTS

# Ridge penalty, in games: so many games without a signal are added to each month's model.
PENALTY = 100
# Half-innings after which all are alike, and runs still to come that are told apart.
LAST_HALF = 20
MOST_RUNS = 60
# Games by which the share of overs weighs in where a state of play is rare.
PRIOR_GAMES = 5


def _month() -> Column:
    return F.trunc("game_date", "month").alias("month")


def _lineup(side: str) -> Column:
    """Mean of the side's features that are there."""
    slots = F.filter(F.array(*[f"{side}{i}" for i in range(1, SLOTS + 1)]), F.isnotnull)
    return F.try_divide(F.aggregate(slots, F.lit(0.0), lambda total, x: total + x), F.size(slots))


# What a game is judged by, less its usual value. A missing one counts as usual.
INPUTS = {
    "homeP_xBA_4weeks": (lambda: F.col("homeP_xBA_4weeks"), 0.33),
    "awayP_xBA_4weeks": (lambda: F.col("awayP_xBA_4weeks"), 0.33),
    "home_lineup": (lambda: _lineup("home"), 0.33),
    "away_lineup": (lambda: _lineup("away"), 0.33),
    "home_runs_28d": (lambda: F.col("home_runs_28d"), 4.5),
    "away_runs_28d": (lambda: F.col("away_runs_28d"), 4.5),
    "close_ou": (lambda: F.col("close_ou"), 8.5),
}


def model_weights(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Intercept and weights of a ridge regression of overs on the inputs.
    ``sums`` has the products of (1, inputs, over) added up over decided games."""
    count, means = sums[0, 0], sums[0] / sums[0, 0]
    spread = sums / count - np.outer(means, means)
    inputs = spread[1:-1, 1:-1]
    scale = np.maximum(np.diag(inputs), 1e-12)
    weights = np.linalg.solve(inputs + np.diag(scale) * PENALTY / count, spread[1:-1, -1])
    return float(means[-1] - weights @ means[1:-1]), weights


def over_under_backtest(games: DataFrame) -> DataFrame:
    """Every game of the training set that has a result, with ``p_over``, the side
    to pick and how the pick turned out. A month without a decided game before it
    has no estimate."""
    games = games.where(F.col("result").isNotNull()).select(
        "game_pk", "game_date", "close_ou", "total_runs", "result", _month(),
        *[(F.coalesce(value().cast("double"), F.lit(usual)) - usual).alias(f"_{name}") for name, (value, usual) in INPUTS.items()])
    inputs = [F.col(f"_{name}") for name in INPUTS]
    row = [F.lit(1.0), *inputs, (F.col("result") == "over").cast("double")]
    pairs = [(i, j) for i in range(len(row)) for j in range(i, len(row))]
    monthly = (games.where(F.col("result") != "push").groupBy("month")
               .agg(F.array(*[F.sum(row[i] * row[j]) for i, j in pairs]).alias("sums")).collect())
    taught = {r["month"]: np.array(r["sums"]) for r in monthly}
    learned = []
    for month in [r[0] for r in games.select("month").distinct().collect()]:
        earlier = [sums for other, sums in sorted(taught.items()) if other < month]
        if earlier:
            sums = np.zeros((len(row), len(row)))
            sums[tuple(np.transpose(pairs))] = np.sum(earlier, axis=0)
            intercept, weights = model_weights(sums + np.triu(sums, 1).T)
            learned.append((month, intercept, weights.tolist()))
    models = games.sparkSession.createDataFrame(learned, "month date, intercept double, weights array<double>")
    margin = reduce(Column.__add__, [F.col("weights")[i] * x for i, x in enumerate(inputs)], F.col("intercept"))
    p_over = F.when(F.col("intercept").isNotNull(), F.greatest(F.lit(0.01), F.least(F.lit(0.99), margin)))
    pick = F.when(F.col("p_over") > 0.5, "over").when(F.col("p_over").isNotNull(), "under")
    outcome = (F.when(F.col("pick").isNull(), F.lit(None).cast("string")).when(F.col("result") == "push", "push")
               .when(F.col("pick") == F.col("result"), "won").otherwise("lost"))
    # One row a month.
    return (games.join(F.broadcast(models), "month", "left").withColumn("p_over", p_over).withColumn("pick", pick)
            .select("game_pk", "game_date", "close_ou", "total_runs", "result", "p_over", "pick", outcome.alias("outcome")))


def half_innings(current: DataFrame) -> DataFrame:
    """``game_pk, game_date, inning, half, number, runs_so_far`` after every
    half-inning with pitches; ``number`` counts them from 1."""
    half = F.initcap("inning_topbot")
    scores = (current.select(*HEADER_COLUMNS[:2], "inning", half.alias("half"), "post_home_score", "post_away_score")
              .where(F.col("half").isin("Top", "Bot")).groupBy(*HEADER_COLUMNS[:2], "inning", "half")
              .agg(F.max("post_home_score").alias("home"), F.max("post_away_score").alias("away"))
              .withColumn("number", 2 * F.col("inning") - (F.col("half") == "Top").cast("int")))
    so_far = Window.partitionBy("game_pk").orderBy("number")
    return scores.select(*HEADER_COLUMNS[:2], "inning", "half", "number",
                         (F.max("home").over(so_far) + F.max("away").over(so_far)).alias("runs_so_far"))


def inplay_over_probability(current: DataFrame, totals: DataFrame) -> DataFrame:
    """The probability of the over after every half-inning of games with a result.

    Earlier months tell how many runs were still to come at the same point of a
    game: the estimate is the share of their games in which that was enough, pushes
    aside. Past the line it is 1."""
    state = F.least(F.col("number"), F.lit(LAST_HALF)).alias("state")
    rows = half_innings(current).join(
        totals.where(F.col("result").isNotNull()).select("game_pk", "close_ou", "total_runs", "result"), "game_pk").select(
        "*", _month(), state)
    to_come = F.greatest(F.lit(0), F.least(F.col("total_runs") - F.col("runs_so_far"), F.lit(MOST_RUNS)))
    counts = rows.groupBy("month", "state", to_come.alias("runs")).count().collect()
    decided = (totals.where(F.col("result").isin("over", "under")).groupBy(_month())
               .agg(F.count_if(F.col("result") == "over"), F.count(F.lit(1))).collect())
    learned = []
    for month in sorted({r["month"] for r in counts}):
        overs, games = np.sum([r[1:] for r in decided if r[0] < month] or [(0, 0)], axis=0).tolist()
        if not games:
            continue
        table = np.zeros((LAST_HALF + 1, MOST_RUNS + 1), np.int64)
        for r in counts:
            if r["month"] < month:
                table[r["state"], r["runs"]] += r["count"]
        learned += [(month, s, overs / games, np.cumsum(own).tolist()) for s, own in enumerate(table)]
    models = rows.sparkSession.createDataFrame(learned, "month date, state int, share double, at_most array<long>")
    need = F.col("close_ou") - F.col("runs_so_far")

    def upto(runs: Column) -> Column:
        """Games in which no more than so many runs were still to come."""
        place = F.least(runs, F.lit(MOST_RUNS)).cast("int")
        return F.when(runs < 0, 0).otherwise(F.get("at_most", place))

    more, fewer = F.get("at_most", F.lit(MOST_RUNS)) - upto(F.floor(need)), upto(F.ceil(need) - 1)
    estimate = (more + PRIOR_GAMES * F.col("share")) / (more + fewer + PRIOR_GAMES)
    p_over = F.when(F.col("share").isNotNull(), F.when(need < 0, 1.0).otherwise(estimate))
    # So many rows a month as there are half-innings in a game.
    return rows.join(F.broadcast(models), ["month", "state"], "left").select(
        "game_pk", "inning", "half", "game_date", "close_ou", "runs_so_far", p_over.alias("p_over"))
