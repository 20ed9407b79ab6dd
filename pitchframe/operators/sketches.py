"""Approximate measures backed by mergeable sketches.

Sketches are built per small group (a pitcher's day, a pitcher's pitch type)
in the partial aggregation and merged on the reduce side, so memory per task
is bounded by the sketch size, not by how many pitches a hot pitcher threw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import XBA, season_of
from pitchframe.operators.trailing import WINDOW_DAYS, lineups_with_dates, starters_with_dates

# KLL sketch size: normalised rank error about 0.3% at k = 1000, well inside a
# 1% budget; sketches of up to k items are exact.
KLL_K = 1000
# HyperLogLog relative standard deviation for distinct counts.
HLL_RSD = 0.01
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_pitcher_trailing_xba(target_pitches: DataFrame, history: DataFrame | None = None,
                                window_days: int = WINDOW_DAYS, k: int = KLL_K) -> DataFrame:
    """Approximate trailing median xBA of each game's starters.

    One KLL sketch per (pitcher, day) of history, range-joined to each
    distinct (starter, game day) with the same bucketed equi-join as the exact
    measure, then merged. ``n_xba`` is exact; the quantile is a value of the
    window within the sketch's rank error.
    """
    history = target_pitches if history is None else history
    starters = starters_with_dates(target_pitches)
    w = F.lit(window_days)
    days = (history.where(F.col(XBA).isNotNull())
            .groupBy(F.col("pitcher").alias("h_player"), "game_date")
            .agg(F.kll_sketch_agg_double(F.col(XBA), F.lit(k)).alias("sketch"),
                 F.count(F.lit(1)).alias("n"))
            .withColumn("h_bucket", F.floor(F.unix_date("game_date") / w)))
    targets = (starters.select(F.col("pitcher").alias("player"), F.col("game_date").alias("as_of"))
               .distinct()
               .withColumn("lo", F.date_sub("as_of", window_days))
               .withColumn("hi", F.date_sub("as_of", 1))
               .withColumn("bucket", F.explode(F.sequence(
                   F.floor(F.unix_date("lo") / w), F.floor(F.unix_date("hi") / w)))))
    merged = (targets.join(days, (targets.player == days.h_player) & (targets.bucket == days.h_bucket)
                           & days.game_date.between(targets.lo, targets.hi), "left")
              .groupBy("player", "as_of")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_xba"),
                   F.kll_merge_agg_double(F.col("sketch"), F.lit(k)).alias("sketch")))
    stats = merged.select(
        "player", "as_of", "n_xba",
        F.when(F.col("n_xba") > 0,
               F.kll_sketch_get_quantile_double(F.col("sketch"), F.lit(0.5)))
        .alias("xba_28d_approx"))
    return (starters.join(stats, (starters.pitcher == stats.player)
                          & (starters.game_date == stats.as_of), "left")
            .select("game_pk", "side", "pitcher",
                    F.coalesce("n_xba", F.lit(0)).cast("long").alias("n_xba"), "xba_28d_approx"))


def approx_batters_faced(current: DataFrame, rsd: float = HLL_RSD) -> DataFrame:
    """Per (season, pitcher): exact pitch count and a HyperLogLog estimate of
    distinct batters faced."""
    return (current.groupBy(season_of("game_date").alias("season"), "pitcher")
            .agg(F.count(F.lit(1)).alias("pitches"),
                 F.approx_count_distinct("batter", rsd).alias("approx_batters")))


def pfx_z_quantiles(current: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of vertical movement per
    pitcher and pitch type, with the exact group size."""
    q = (current.where(F.col("pitch_type").isNotNull() & F.col("pfx_z").isNotNull())
         .groupBy("pitcher", "pitch_type")
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx("pfx_z", [0.1, 0.5, 0.9], accuracy).alias("q")))
    return q.select("pitcher", "pitch_type", "n", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


FORM_DAYS = (7, 28, 365)


def trailing_form_windows(current: DataFrame, windows: tuple[int, ...] = FORM_DAYS, k: int = KLL_K) -> DataFrame:
    """Approximate median xBA of every game's starters and batters over several
    windows before it: ``game_pk, side, role, player, days, n_xba, xba``.

    A player's values of a day are one sketch with its exact count, and a window merges
    those of its days. The days of a player are in one partition, as many as the calendar
    has, so no sketch is sent to the games that use it."""
    roles = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("player"))
                                for role in ("pitcher", "batter")])).alias("r")
    day = F.unix_date("game_date").alias("day")
    keys = ["role", "player", "day"]
    history = (current.where(F.col(XBA).isNotNull()).select(roles, day, XBA).select("r.*", "day", XBA)
               .dropna(subset=keys).groupBy(*keys)
               .agg(F.kll_sketch_agg_double(F.col(XBA), F.lit(k)).alias("sketch"), F.count(F.lit(1)).alias("n")))
    starters = starters_with_dates(current).select("game_pk", "side", F.lit("pitcher").alias("role"), F.col("pitcher").alias("player"), day)
    lineups = lineups_with_dates(current).select("game_pk", "side", F.lit("batter").alias("role"), F.col("batter").alias("player"), day)
    games = (starters.unionByName(lineups).groupBy(*keys)
             .agg(F.collect_list(F.struct("game_pk", "side")).alias("games")))

    def form(days: int) -> Column:
        before = Window.partitionBy("role", "player").orderBy("day").rangeBetween(-days, -1)
        return F.struct(F.lit(days).alias("days"), F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("n_xba"),
                        F.kll_merge_agg_double(F.col("sketch"), F.lit(k)).over(before).alias("sketch"))

    forms = (history.unionByName(games, allowMissingColumns=True).select("role", "player", "games", F.array(*map(form, windows)).alias("forms"))
             .where(F.col("games").isNotNull()).select("role", "player", "games", F.explode("forms").alias("form"))
             .select("role", "player", "games", "form.days", "form.n_xba",
                     F.when(F.col("form.n_xba") > 0, F.kll_sketch_get_quantile_double("form.sketch", F.lit(0.5))).alias("xba")))
    return (forms.select("*", F.explode("games").alias("game"))
            .select("game.game_pk", "game.side", "role", "player", "days", "n_xba", "xba"))
