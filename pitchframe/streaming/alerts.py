"""Alerts from the live feed: once per game, when its runs first pass the closing line.

The stream brings deliveries in order of arrival, but only the time they were published
decides, and some arrive late. So each batch adds to a stored log of what every game's
deliveries said at each time, and the alerts of the days it changed are found anew.
The log has a row per game and time, whatever is delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.operators.lines import _HOME_LINES, _TOTALS
from pitchframe.operators.versions import CURRENT_PITCHES_CTE as _CUR
from pitchframe.session import discard, materialize
from pitchframe.sources.storage import DAY, keep_days, merge_days, read_report, remove_own
from pitchframe.sources.tables import DELIVERY_SCHEMA, PITCH_KEY, typed_times
from pitchframe.streaming.feed import file_stream, finish, follow

KNOWN = ["home", "away", "inning"]


def _at_each_time(rows: DataFrame) -> DataFrame:
    """The greatest scores and inning that a game's deliveries had at each time."""
    return rows.groupBy("game_pk", DAY, "published_at").agg(*[F.max(c).alias(c) for c in KNOWN])


def over_alerts(log: DataFrame, lines: DataFrame) -> DataFrame:
    """The first time that each game's known total exceeds its line."""
    so_far = Window.partitionBy("game_pk").orderBy("published_at")
    total = F.max("home").over(so_far) + F.max("away").over(so_far)
    past = (log.withColumns({"known_total": total, "inning": F.max("inning").over(so_far)}).join(lines, "game_pk")
            .where(F.col("known_total") > F.col("close_ou")))
    return past.groupBy("game_pk", DAY, "close_ou").agg(
        F.min("published_at").alias("alerted_at"), F.min_by("known_total", "published_at").alias("known_total"),
        F.min_by("inning", "published_at").alias("inning"))


def start_alerts(spark: SparkSession, deliveries: str, store: str, pitches: DataFrame, lines: DataFrame,
                 processing_time: str | None = "30 seconds"):
    """Keep ``{store}/alerts`` current from the delivery log ``deliveries``.

    ``pitches`` has the versions that deliveries name, ``lines`` each game's
    ``close_ou``. A delivery without its version counts for nothing. With
    ``processing_time=None`` it takes every file present and stops."""
    facts = pitches.select(*PITCH_KEY, "updated_at", DAY, F.col("post_home_score").alias("home"),
                           F.col("post_away_score").alias("away"), "inning").dropDuplicates([*PITCH_KEY, "updated_at"])

    def take(batch: DataFrame, number: int) -> None:
        news = materialize(_at_each_time(batch.join(facts, [*PITCH_KEY, "updated_at"])))
        staging = f"{store}/_staging/{number}"
        days = merge_days(news, f"{store}/log", staging, _at_each_time, DataFrame.exceptAll)
        discard(news)
        if days:
            log = spark.read.parquet(f"{store}/log").where(F.col(DAY).isin(days))
            keep_days(over_alerts(log, lines), days, f"{store}/alerts")
            remove_own(spark, staging)

    return follow(typed_times(file_stream(spark, deliveries, DELIVERY_SCHEMA)), f"{store}/_checkpoint", take, processing_time)


def run_alerts(spark: SparkSession, deliveries: str, store: str, pitches: DataFrame, lines: DataFrame) -> DataFrame:
    """Process every delivery present, stop, and return the alerts."""
    finish(start_alerts(spark, deliveries, store, pitches, lines, processing_time=None))
    empty = spark.createDataFrame([], "game_pk long, game_date date, close_ou double, alerted_at timestamp, known_total int, inning int")
    stored = read_report(spark, f"{store}/alerts")
    return empty if stored is None else stored.select(*empty.columns)


# Reference SQL (DuckDB) for the final state.
LIVE_OVER_ALERTS_SQL = f"""
WITH {_CUR}, {_HOME_LINES}, {_TOTALS},
v AS (SELECT DISTINCT game_pk, at_bat_number, pitch_number, updated_at, game_date, post_home_score, post_away_score, inning FROM px),
d AS (SELECT v.*, published_at FROM pitch_deliveries JOIN v USING (game_pk, at_bat_number, pitch_number, updated_at)),
k AS (SELECT d.game_pk, d.game_date, close_ou, published_at, max(post_home_score) OVER w + max(post_away_score) OVER w AS total,
             max(inning) OVER w AS inning FROM d JOIN gt USING (game_pk)
      WINDOW w AS (PARTITION BY d.game_pk ORDER BY published_at RANGE UNBOUNDED PRECEDING))
SELECT DISTINCT ON (game_pk) game_pk, game_date, close_ou, published_at AS alerted_at, total AS known_total, inning
FROM k WHERE total > close_ou ORDER BY game_pk, published_at
"""
