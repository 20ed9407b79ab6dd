"""Game-level facts derived from pitches: headers, sides, starters, lineups
and final scores. All group by ``game_pk`` (never skewed: a game holds a few
hundred pitches), so partial aggregation keeps every shuffle small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import BOT, TOP, batting_side
from pitchframe.operators.versions import CURRENT_PITCHES_CTE as _CUR

HEADER_COLUMNS = ["game_pk", "game_date", "home_team", "away_team"]


def game_headers(pitches: DataFrame) -> DataFrame:
    """Distinct (game_pk, game_date, home_team, away_team); repeated and
    re-published rows add nothing."""
    return pitches.select(*HEADER_COLUMNS).distinct()


def team_opponents(pitches: DataFrame) -> DataFrame:
    """Two rows per game: the home team against the away team and the reverse."""
    headers = game_headers(pitches)
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team"),
                 F.col("away_team").alias("opponent")),
        F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team"),
                 F.col("home_team").alias("opponent")),
    )
    return (headers.select("game_pk", "game_date", F.explode(sides).alias("s"))
            .select("game_pk", "game_date", "s.side", "s.team", "s.opponent"))


def starting_pitchers(current: DataFrame) -> DataFrame:
    """Per game and side, the pitcher of the earliest pitch of inning 1.

    The home side pitches the top of the first, the away side the bottom.
    Order is by (at_bat_number, pitch_number), never by row order, so a
    newest-first feed still finds the starter, not a first-inning reliever.
    """
    first = current.where((F.col("inning") == 1) & F.col("inning_topbot").isin(TOP, BOT))
    return (first
            .withColumn("side", F.when(F.col("inning_topbot") == TOP, F.lit("home"))
                        .otherwise(F.lit("away")))
            .groupBy("game_pk", "side")
            .agg(F.min_by("pitcher", F.struct("at_bat_number", "pitch_number")).alias("pitcher")))


def game_lineups(pitches: DataFrame) -> DataFrame:
    """Everyone who batted for each side of each game, substitutes included."""
    return (pitches.select("game_pk", batting_side().alias("side"), "batter")
            .where(F.col("side").isNotNull())
            .distinct())


def game_results(current: DataFrame) -> DataFrame:
    """Final score and winner of every game: each side's runs are the greatest
    post-pitch score it reached."""
    g = (current.groupBy(*HEADER_COLUMNS)
         .agg(F.max("post_home_score").alias("home_runs"),
              F.max("post_away_score").alias("away_runs")))
    return (g.withColumn("total_runs", F.col("home_runs") + F.col("away_runs"))
            .withColumn("winner",
                        F.when(F.col("home_runs") > F.col("away_runs"), F.col("home_team"))
                        .when(F.col("away_runs") > F.col("home_runs"), F.col("away_team")))
            .select(*HEADER_COLUMNS, "home_runs", "away_runs", "total_runs", "winner"))


# Reference SQL (DuckDB) for the game-level queries.

GAME_HEADERS_SQL = "SELECT DISTINCT game_pk, game_date, home_team, away_team FROM pitches"

TEAM_OPPONENTS_SQL = """
WITH h AS (SELECT DISTINCT game_pk, game_date, home_team, away_team FROM pitches)
SELECT game_pk, game_date, 'home' AS side, home_team AS team, away_team AS opponent FROM h
UNION ALL
SELECT game_pk, game_date, 'away' AS side, away_team AS team, home_team AS opponent FROM h
"""

STARTING_PITCHERS_SQL = f"""
WITH {_CUR}
SELECT game_pk, side, pitcher FROM (
  SELECT game_pk, CASE WHEN inning_topbot = 'Top' THEN 'home' ELSE 'away' END AS side, pitcher,
         row_number() OVER (PARTITION BY game_pk, inning_topbot
                            ORDER BY at_bat_number, pitch_number) AS rn
  FROM cur WHERE inning = 1 AND inning_topbot IN ('Top', 'Bot'))
WHERE rn = 1
"""

GAME_LINEUPS_SQL = """
SELECT DISTINCT game_pk, CASE WHEN inning_topbot = 'Bot' THEN 'home' ELSE 'away' END AS side, batter
FROM pitches WHERE inning_topbot IN ('Top', 'Bot')
"""

GAME_RESULTS_SQL = f"""
WITH {_CUR},
r AS (SELECT game_pk, game_date, home_team, away_team, max(post_home_score) AS home_runs,
             max(post_away_score) AS away_runs
      FROM cur GROUP BY game_pk, game_date, home_team, away_team)
SELECT game_pk, game_date, home_team, away_team, home_runs, away_runs,
       CAST(home_runs + away_runs AS INTEGER) AS total_runs,
       CASE WHEN home_runs > away_runs THEN home_team
            WHEN away_runs > home_runs THEN away_team END AS winner
FROM r
"""
