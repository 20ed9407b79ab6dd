"""What every pitch was worth in runs, given count, outs and runners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import season_of
from pitchframe.operators.versions import CURRENT_PITCHES_CTE as _CUR
from pitchframe.session import materialize

INPUTS = ["game_pk", "at_bat_number", "pitch_number", "game_date", "inning", "inning_topbot", "outs_when_up", "balls", "strikes",
          "on_1b", "on_2b", "on_3b", "home_score", "away_score", "post_home_score", "post_away_score"]


def pitch_run_values(current: DataFrame) -> DataFrame:
    """``run_exp``, the mean runs still to come in the half-inning from the pitch's
    state, and ``delta_run_exp``: the runs it brought plus what it changed in that.

    A state is the season, outs, count and occupied bases, a few hundred a season,
    so the means are small enough to send to every task whatever the history."""
    half = F.lower("inning_topbot")
    inning = Window.partitionBy("game_pk", "inning", "half")
    pitches = (current.withColumn("half", half).where(F.col("half").isin("top", "bot"))
               .withColumn("before", F.when(F.col("half") == "top", F.col("away_score")).otherwise(F.col("home_score")))
               .withColumn("after", F.when(F.col("half") == "top", F.col("post_away_score")).otherwise(F.col("post_home_score")))
               .select("game_pk", "at_bat_number", "pitch_number", "inning", "half", "before", "after",
                       (F.max("after").over(inning) - F.col("before")).alias("to_come"),
                       F.struct(season_of("game_date").alias("season"), "outs_when_up", "balls", "strikes",
                                *[F.col(base).isNotNull().alias(base) for base in ("on_1b", "on_2b", "on_3b")]).alias("state")))
    pitches = materialize(pitches)
    expected = pitches.groupBy("state").agg(F.avg("to_come").alias("run_exp"))
    following = F.lead("run_exp", 1, 0.0).over(inning.orderBy("at_bat_number", "pitch_number"))
    return (pitches.join(F.broadcast(expected), "state")
            .select("game_pk", "at_bat_number", "pitch_number", "run_exp",
                    (F.col("after") - F.col("before") + following - F.col("run_exp")).alias("delta_run_exp")))


PITCH_RUN_VALUES_SQL = f"""
WITH {_CUR},
h AS (SELECT *, lower(inning_topbot) AS half, CASE lower(inning_topbot) WHEN 'top' THEN away_score ELSE home_score END AS b,
             CASE lower(inning_topbot) WHEN 'top' THEN post_away_score ELSE post_home_score END AS a
      FROM cur WHERE lower(inning_topbot) IN ('top', 'bot')),
m AS (SELECT *, max(a) OVER (PARTITION BY game_pk, inning, half) - b AS r FROM h),
e AS (SELECT *, avg(r) OVER (PARTITION BY year(game_date), outs_when_up, balls, strikes, on_1b IS NULL, on_2b IS NULL,
                                          on_3b IS NULL) AS run_exp FROM m)
SELECT game_pk, at_bat_number, pitch_number, run_exp,
       a - b + coalesce(lead(run_exp) OVER (PARTITION BY game_pk, inning, half ORDER BY at_bat_number, pitch_number), 0) - run_exp
       AS delta_run_exp FROM e
"""
