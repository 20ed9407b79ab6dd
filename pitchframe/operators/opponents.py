"""xBA of batters and pitchers, each corrected for the opponents they faced.

A player's effect is what his batted balls had above the season's mean and above his
opponents' effects, drawn towards zero as if he had ``PRIOR_BALLS`` more of no effect.
The effects of all players depend on each other: they solve one symmetric system of
linear equations, with an equation per player and a coefficient per pair that met.

Batted balls are first reduced to these pairs. Conjugate gradients then need one
join of the pairs with the players a step, in which a pitcher who faced everybody is
an aggregate like any other, and about as many steps however long the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import XBA, season_of
from pitchframe.session import discard, materialize

PRIOR_BALLS = 50
# Steps end when the equations' error has shrunk by this factor.
ACCURACY = 1e-11
PLAYER = ["season", "role", "player"]


def _pairs(current: DataFrame) -> DataFrame:
    """Both directions of every pair: ``season, role, player, other_role, other``
    with its number of batted balls and their summed xBA."""
    met = (current.where(F.col(XBA).isNotNull()).groupBy(season_of("game_date").alias("season"), "batter", "pitcher")
           .agg(F.count(F.lit(1)).alias("balls"), F.sum(XBA).alias("xba")))
    both = F.explode(F.array(*[F.struct(F.lit(a).alias("role"), F.col(a).alias("player"), F.lit(b).alias("other_role"),
                                        F.col(b).alias("other")) for a, b in (("batter", "pitcher"), ("pitcher", "batter"))]))
    return met.select("season", both.alias("p"), "balls", "xba").select("season", "p.*", "balls", "xba")


def solve_effects(players: DataFrame, pairs: DataFrame) -> DataFrame:
    """``players`` (``balls`` and ``excess``, the summed xBA above the mean) with each
    one's ``effect``, by conjugate gradients scaled by the diagonal."""
    diagonal = F.col("balls") + PRIOR_BALLS
    opponents = pairs.select("season", F.col("role").alias("_role"), F.col("player").alias("_player"),
                             F.col("other_role").alias("role"), F.col("other").alias("player"), F.col("balls").alias("_met"))
    state = materialize(players.withColumns({"effect": F.lit(0.0), "rest": F.col("excess"), "step": F.col("excess") / diagonal}))
    start = None
    while True:
        faced = (state.select(*PLAYER, "step").join(opponents, PLAYER).groupBy("season", "_role", "_player")
                 .agg(F.sum(F.col("step") * F.col("_met")).alias("_faced"))
                 .withColumnsRenamed({"_role": "role", "_player": "player"}))
        turned = materialize(state.join(faced, PLAYER).withColumn("turned", diagonal * F.col("step") + F.col("_faced"))
                             .drop("_faced"))
        discard(state)
        rest, moved = F.col("rest"), F.col("turned")
        along, error, mixed, square = turned.agg(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in (
            F.col("step") * moved, rest * rest / diagonal, rest * moved / diagonal, moved * moved / diagonal)]).first()
        start = error if start is None else start
        if not along or error <= start * ACCURACY ** 2:
            return turned.select(*players.columns, "effect")
        length = error / along
        left = max(0.0, error - 2 * length * mixed + length ** 2 * square)
        new_rest = rest - length * moved
        state = turned.select(*players.columns, (F.col("effect") + length * F.col("step")).alias("effect"), new_rest.alias("rest"),
                              (new_rest / diagonal + left / error * F.col("step")).alias("step"))
        # The next step reads it from here, and removes the frame before it.
        state.stored_at = turned.stored_at


def opponent_adjusted_xba(current: DataFrame) -> DataFrame:
    """``season, role, player, batted_balls, xba, adjusted_xba``: the mean xBA of each
    player's batted balls, and the season's mean plus his effect."""
    pairs = materialize(_pairs(current))
    mean = (pairs.where("role = 'batter'").groupBy("season").agg((F.sum("xba") / F.sum("balls")).alias("mean")))
    players = (pairs.groupBy(*PLAYER).agg(F.sum("balls").alias("balls"), F.sum("xba").alias("xba"))
               .join(mean, "season").withColumn("excess", F.col("xba") - F.col("balls") * F.col("mean")))
    return solve_effects(materialize(players), pairs).select(
        *PLAYER, F.col("balls").alias("batted_balls"), (F.col("xba") / F.col("balls")).alias("xba"),
        (F.col("mean") + F.col("effect")).alias("adjusted_xba"))
