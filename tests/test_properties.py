"""Properties of the trailing features: invariance under repartitioning,
no information from the game's own day or later, and the bucketed range
join equal to a plain range join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from pitchframe.functions.columns import XBA
from pitchframe.operators import pregame, trailing
from pitchframe.operators.versions import current_pitches
from pitchframe.sources.tables import read_pitches, read_table


def rows_of(df):
    return oracle.normalized_rows(oracle.spark_rows(df))


@pytest.fixture(scope="module")
def current(spark, data_root):
    return current_pitches(read_pitches(spark, f"{data_root}/sf0.001")).cache()


def test_repartitioning_changes_nothing(current):
    base = trailing.game_features(current)
    shuffled = trailing.game_features(current.repartition(3, "batter"))
    assert rows_of(base) == rows_of(shuffled)


def test_no_information_from_game_day_or_later(current):
    """Scrambling xBA on and after a day leaves that day's features alone."""
    day = current.agg(F.percentile_approx(F.unix_date("game_date"), 0.5)).first()[0]
    cutoff = F.date_from_unix_date(F.lit(day))
    changed = current.withColumn(
        XBA, F.when(F.col("game_date") >= cutoff, F.rand(3)).otherwise(F.col(XBA)))
    targets = current.where(F.col("game_date") == cutoff)
    targets_changed = changed.where(F.col("game_date") == cutoff)
    a = trailing.game_features(targets, current)
    b = trailing.game_features(targets_changed, changed)
    assert a.count() > 0
    assert rows_of(a) == rows_of(b)


def test_trailing_window_equals_plain_range_join(current):
    """Day histories give what joining every game with its window's pitches gives, also
    for players that are unknown or have no history."""
    targets = trailing.lineups_with_dates(current).select(
        "game_pk", "side", F.col("batter").alias("player"), F.col("game_date").alias("as_of"))
    odd = targets.limit(1)
    targets = (targets.unionByName(odd.withColumn("game_pk", F.lit(-1).cast("long")))
               .unionByName(odd.withColumn("player", F.lit(-1).cast("long")))
               .unionByName(odd.withColumn("player", F.lit(None).cast("long")))).cache()
    unknown = current.limit(5).withColumn("batter", F.lit(None).cast("long"))
    got = trailing.trailing_window(trailing.player_days(current.unionByName(unknown), "batter"), targets)
    h = current.select("batter", "game_date", "at_bat_number", XBA)
    plain = (targets.join(h, (targets.player == h.batter)
                          & h.game_date.between(F.date_sub(targets.as_of, trailing.WINDOW_DAYS),
                                                F.date_sub(targets.as_of, 1)), "left")
             .groupBy(*targets.columns)
             .agg(F.count_distinct("game_date", "at_bat_number").alias("pa"), F.count(XBA).alias("n_xba"),
                  F.median(XBA).alias("xba")))
    assert got.count() == targets.count()
    assert rows_of(got) == rows_of(plain)


def test_pregame_rows_ignore_the_day_and_later(spark, data_root):
    """Without any pitch from a day on, the rows of games up to that day stay."""
    lines = read_table(spark, f"{data_root}/sf0.01", "betting_lines")
    pitches = current_pitches(read_pitches(spark, f"{data_root}/sf0.01")).cache()
    day = pitches.agg(F.percentile_approx(F.unix_date("game_date"), 0.6)).first()[0]
    day = F.date_from_unix_date(F.lit(day))
    rows = pregame.pregame_features(pitches, lines).where(F.col("game_date") <= day)
    earlier = pregame.pregame_features(pitches.where(F.col("game_date") < day), lines).where(F.col("game_date") <= day)
    assert rows.where(F.col("home1").isNotNull()).count() > 0
    assert rows_of(rows) == rows_of(earlier)
