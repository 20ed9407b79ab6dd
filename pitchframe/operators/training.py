"""The training set of the over/under models: what was known before each game,
its closing line, and how it ended.

A team's past is first reduced to one row per day it played. Sums over the days
before a game are then range frames over these rows, so history is read once and
never joined to games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import season_of
from pitchframe.operators.games import game_results, starting_pitchers, team_opponents
from pitchframe.operators.lines import _FORM, _HOME_LINES, _TOTALS, game_totals_vs_line

BULLPEN_DAYS = 3
SCORING_DAYS = 28
SITUATION = ["starter_rest", "bullpen_3d", "runs_28d"]


def starter_rest(current: DataFrame) -> DataFrame:
    """``game_pk, side, starter_rest``: days since the starter last pitched on an
    earlier day, for any team; null if he never did."""
    days = current.select("pitcher", "game_date").distinct()
    before = F.lag("game_date").over(Window.partitionBy("pitcher").orderBy("game_date"))
    rest = days.withColumn("starter_rest", F.date_diff("game_date", before))
    dates = current.select("game_pk", "game_date").distinct()
    return (starting_pitchers(current).join(dates, "game_pk").join(rest, ["pitcher", "game_date"])
            .select("game_pk", "side", "starter_rest"))


def team_load(current: DataFrame) -> DataFrame:
    """``team, game_date, bullpen_3d, runs_28d`` for every day a team played: pitches
    by others than its starters in the 3 days before, and its mean runs a game in the
    28 days before, null without games."""
    half = F.lower("inning_topbot")
    thrown = (current.withColumn("side", F.when(half == "top", "home").when(half == "bot", "away"))
              .groupBy("game_pk", "side", "pitcher").agg(F.count(F.lit(1)).alias("pitches")))
    relief = (thrown.join(starting_pitchers(current), ["game_pk", "side", "pitcher"], "left_anti")
              .groupBy("game_pk", "side").agg(F.sum("pitches").alias("relief")))
    runs = game_results(current).select("game_pk", F.expr("stack(2, 'home', home_runs, 'away', away_runs) as (side, runs)"))
    days = (team_opponents(current).join(runs, ["game_pk", "side"]).join(relief, ["game_pk", "side"], "left")
            .groupBy("team", "game_date").agg(F.sum("relief").alias("relief"), F.sum("runs").alias("runs"),
                                              F.count("runs").alias("games")))

    def before(column: str, length: int) -> F.Column:
        return F.sum(column).over(Window.partitionBy("team").orderBy(F.unix_date("game_date")).rangeBetween(-length, -1))

    return days.select("team", "game_date", F.coalesce(before("relief", BULLPEN_DAYS), F.lit(0)).alias("bullpen_3d"),
                       F.try_divide(before("runs", SCORING_DAYS), before("games", SCORING_DAYS)).alias("runs_28d"))


def training_set(features: DataFrame, current: DataFrame, lines: DataFrame) -> DataFrame:
    """Every row and column of the game ``features``, with the season, both sides'
    rest, bullpen load and scoring, and the closing line, total and result."""
    sides = (team_opponents(current).select("game_pk", "game_date", "side", "team").join(team_load(current), ["team", "game_date"])
             .join(starter_rest(current), ["game_pk", "side"], "left"))
    wide = sides.groupBy("game_pk").agg(*[F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{side}_{name}")
                                          for side in ("home", "away") for name in SITUATION])
    results = game_totals_vs_line(current, lines).select("game_pk", "close_ou", "total_runs", "result")
    return (features.withColumn("season", season_of("game_date")).join(wide, "game_pk", "left")
            .join(results, "game_pk", "left"))


# Reference SQL (DuckDB): plain joins of every game with the days before it.
TRAINING_SET_SQL = f"""
WITH {_FORM}, {_HOME_LINES}, {_TOTALS},
sd AS (SELECT DISTINCT game_pk, game_date, 'home' AS side, home_team AS team FROM cur
       UNION SELECT DISTINCT game_pk, game_date, 'away', away_team FROM cur),
th AS (SELECT game_pk, CASE lower(inning_topbot) WHEN 'top' THEN 'home' WHEN 'bot' THEN 'away' END AS side, pitcher, count(*) AS n
       FROM cur GROUP BY ALL),
rl AS (SELECT game_pk, side, sum(n) AS n FROM th ANTI JOIN st USING (game_pk, side, pitcher) GROUP BY ALL),
rn2 AS (SELECT game_pk, max(post_home_score) AS h, max(post_away_score) AS a FROM cur GROUP BY ALL),
tg AS (SELECT sd.*, coalesce(rl.n, 0) AS relief, CASE side WHEN 'home' THEN h ELSE a END AS runs
       FROM sd JOIN rn2 USING (game_pk) LEFT JOIN rl USING (game_pk, side)),
ld AS (SELECT s.game_pk, s.side, coalesce(sum(t.relief) FILTER (WHERE t.game_date >= s.game_date - 3), 0) AS bullpen,
              avg(t.runs) AS runs
       FROM sd s LEFT JOIN tg t ON t.team = s.team AND t.game_date BETWEEN s.game_date - 28 AND s.game_date - 1 GROUP BY ALL),
rs AS (SELECT st.game_pk, st.side, st.game_date - max(c.game_date) AS rest
       FROM st LEFT JOIN cur c ON c.pitcher = st.pitcher AND c.game_date < st.game_date GROUP BY st.game_pk, st.side, st.game_date)
SELECT gf.*, year(gf.game_date) AS season, hr.rest AS home_starter_rest, hl.bullpen AS home_bullpen_3d, hl.runs AS home_runs_28d,
       ar.rest AS away_starter_rest, al.bullpen AS away_bullpen_3d, al.runs AS away_runs_28d, close_ou, total_runs, result
FROM gf JOIN gt USING (game_pk) LEFT JOIN ld hl ON hl.game_pk = gf.game_pk AND hl.side = 'home'
LEFT JOIN ld al ON al.game_pk = gf.game_pk AND al.side = 'away' LEFT JOIN rs hr ON hr.game_pk = gf.game_pk AND hr.side = 'home'
LEFT JOIN rs ar ON ar.game_pk = gf.game_pk AND ar.side = 'away'
"""
