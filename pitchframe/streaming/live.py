"""Live views over the streaming pitch feed: batter days, game scores and
pitcher counts, late corrections included. See :mod:`pitchframe.streaming.feed`."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.columns import STRIKEOUT_EVENTS, XBA, count_if
from pitchframe.operators.batting import BATTER_DAILY_LINE_SQL, batter_daily_line
from pitchframe.operators.versions import CURRENT_PITCHES_CTE as _CUR
from pitchframe.sources.storage import DAY, read_report
from pitchframe.sources.tables import PITCH_KEY
from pitchframe.streaming.feed import finish, follow, pitch_stream, report_keeper


def game_scores(current: DataFrame) -> DataFrame:
    """Score, progress and freshness of every game."""
    return current.groupBy("game_pk").agg(
        F.max("post_home_score").alias("home_score"), F.max("post_away_score").alias("away_score"),
        F.max("at_bat_number").alias("last_at_bat"), F.count(F.lit(1)).alias("pitches"),
        F.max("updated_at").alias("last_update"), F.max(DAY).alias(DAY))


def pitcher_counts(current: DataFrame) -> DataFrame:
    """Pitches, batters faced and strikeouts of every pitcher in every game."""
    return current.groupBy("game_pk", "pitcher").agg(
        F.count(F.lit(1)).alias("pitches"), F.count_distinct("at_bat_number").alias("batters_faced"),
        count_if(F.col("events").isin(*STRIKEOUT_EVENTS)).alias("strikeouts"),
        F.max("updated_at").alias("last_pitch_at"), F.max(DAY).alias(DAY))


class View(NamedTuple):
    """``inputs`` are the pitch columns the report needs besides the pitch's key,
    day and time; only these are kept. ``schema`` is that of the view."""
    report: Callable[[DataFrame], DataFrame]
    inputs: list[str]
    schema: str


VIEWS = {
    "batter_daily": View(batter_daily_line, ["batter", XBA],
                         f"game_date date, batter bigint, at_bats bigint, {XBA} double"),
    "game_scores": View(game_scores, ["post_home_score", "post_away_score"],
                        "game_pk bigint, home_score int, away_score int, last_at_bat int, pitches bigint, "
                        "last_update timestamp"),
    "pitcher_counts": View(pitcher_counts, ["pitcher", "events"],
                           "game_pk bigint, pitcher bigint, pitches bigint, batters_faced bigint, strikeouts bigint, "
                           "last_pitch_at timestamp"),
}


def start_view(spark: SparkSession, view: str, source: str, store: str, processing_time: str | None = "30 seconds"):
    """Start the live view ``view`` (a key of :data:`VIEWS`) over the pitch table
    ``source``. All its data lies below ``{store}/{view}``. With
    ``processing_time=None`` it takes every file present and stops."""
    report, inputs, _ = VIEWS[view]
    stream = pitch_stream(spark, source).select(*PITCH_KEY, DAY, "updated_at", *inputs)
    return follow(stream, f"{store}/{view}/_checkpoint", report_keeper(f"{store}/{view}", f"{store}/{view}/view", report),
                  processing_time)


def read_view(spark: SparkSession, view: str, store: str) -> DataFrame:
    """The current table of a live view; empty before the first pitch."""
    empty = spark.createDataFrame([], VIEWS[view].schema)
    stored = read_report(spark, f"{store}/{view}/view")
    return empty if stored is None else stored.select(*empty.columns)


def run_view(spark: SparkSession, view: str, source: str, store: str) -> DataFrame:
    """Process every pitch file present, stop, and return the view's table."""
    finish(start_view(spark, view, source, store, processing_time=None))
    return read_view(spark, view, store)


# Reference SQL (DuckDB) for the final state of each view over all rows.
LIVE_BATTER_DAILY_SQL = BATTER_DAILY_LINE_SQL

LIVE_GAME_SCORES_SQL = f"""
WITH {_CUR}
SELECT game_pk, max(post_home_score) AS home_score, max(post_away_score) AS away_score,
       max(at_bat_number) AS last_at_bat, count(*) AS pitches, max(updated_at) AS last_update
FROM cur GROUP BY game_pk
"""

LIVE_PITCHER_COUNTS_SQL = f"""
WITH {_CUR}
SELECT game_pk, pitcher, count(*) AS pitches, count(DISTINCT at_bat_number) AS batters_faced,
       count(*) FILTER (WHERE events IN ('strikeout', 'strikeout_double_play')) AS strikeouts,
       max(updated_at) AS last_pitch_at
FROM cur GROUP BY game_pk, pitcher
"""
