"""Daily batting lines: plate appearances and median xBA per batter and day,
optionally with the batter's team attached through the ID register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import HIT_EVENTS, STRIKEOUT_EVENTS, XBA, at_bat_key, season_of
from pitchframe.operators.versions import CURRENT_PITCHES_CTE as _CUR


def batter_daily_line(current: DataFrame, per_game: bool = False) -> DataFrame:
    """Per (game_date, batter): distinct at-bat numbers and the median
    non-null xBA, 0.0 when the batter put no ball in play with an xBA.

    Both measures come from one grouped aggregate (partial on the map side): a
    day's at-bat numbers are few, so they merge as a set; the median is exact. By default two games on one day with equal at-bat
    numbers count once, as the daily line has always counted them;
    ``per_game`` counts them apart.
    """
    return (current.groupBy("game_date", "batter")
            .agg(F.size(F.collect_set(at_bat_key(per_game))).cast("long").alias("at_bats"),
                 F.coalesce(F.median(XBA), F.lit(0.0)).alias(XBA)))


HARD_HIT_MPH = 95
SWEET_SPOT_DEGREES = (8, 32)


def batted_ball_quality(current: DataFrame) -> DataFrame:
    """Per season, role and player: how hard and at what angle balls were hit, by
    the batter and off the pitcher. A batted ball has a result and a speed."""
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("player")) for role in ("batter", "pitcher")])
    hard = F.col("launch_speed") >= HARD_HIT_MPH
    return (current.where(F.col("events").isNotNull() & F.col("launch_speed").isNotNull())
            .select(season_of("game_date").alias("season"), "launch_speed", "launch_angle", F.explode(roles).alias("r"))
            .groupBy("season", "r.role", "r.player")
            .agg(F.count(F.lit(1)).alias("batted_balls"), F.avg("launch_speed").alias("avg_exit_velocity"),
                 F.max("launch_speed").alias("max_exit_velocity"), F.count_if(hard).alias("hard_hit"),
                 F.count_if(F.col("launch_angle").between(*SWEET_SPOT_DEGREES)).alias("sweet_spot"))
            .select("season", "role", "player", "batted_balls", "avg_exit_velocity", "max_exit_velocity", "hard_hit",
                    (F.col("hard_hit") / F.col("batted_balls")).alias("hard_hit_rate"), "sweet_spot",
                    (F.col("sweet_spot") / F.col("batted_balls")).alias("sweet_spot_rate")))


def batter_teams(register: DataFrame, stints: DataFrame) -> DataFrame:
    """(batter, season, teamID) through register.key_bbref = stints.playerID.

    Text keys match exactly; repeated stint rows and duplicate register
    entries collapse in the distinct.
    """
    reg = (register.where(F.col("key_bbref").isNotNull() & F.col("key_mlbam").isNotNull())
           .select(F.col("key_mlbam").alias("batter"), F.col("key_bbref")))
    st = stints.select(F.col("playerID").alias("key_bbref"), F.col("yearID").alias("season"), "teamID")
    return reg.join(st, "key_bbref").select("batter", "season", "teamID").distinct()


def batter_daily_table(current: DataFrame, register: DataFrame, stints: DataFrame) -> DataFrame:
    """The daily line with the batter's team(s) of that season attached.

    Batters without a link drop out; a batter traded during the season
    appears once per team, so summing over teams double counts him.
    """
    return attach_team(batter_daily_line(current), batter_teams(register, stints))


def attach_team(daily: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``teamID`` to daily lines by batter and the season of the day.
    Unlinked batters drop out; a traded batter repeats once per team."""
    return (daily.withColumn("season", season_of("game_date"))
            .join(teams, ["batter", "season"])
            .select("game_date", "batter", "at_bats", XBA, "teamID"))


# Reference SQL (DuckDB).
BATTER_DAILY_LINE_SQL = f"""
WITH {_CUR}
SELECT game_date, batter, count(DISTINCT at_bat_number) AS at_bats,
       coalesce(median(estimated_ba_using_speedangle), 0.0) AS estimated_ba_using_speedangle
FROM cur GROUP BY game_date, batter
"""

BATTER_DAILY_TABLE_SQL = f"""
WITH {_CUR},
d AS (SELECT game_date, batter, count(DISTINCT at_bat_number) AS at_bats,
             coalesce(median(estimated_ba_using_speedangle), 0.0) AS estimated_ba_using_speedangle
      FROM cur GROUP BY game_date, batter),
t AS (SELECT DISTINCT r.key_mlbam AS batter, s.yearID AS season, s.teamID
      FROM player_register r JOIN batting_stints s ON s.playerID = r.key_bbref
      WHERE r.key_bbref IS NOT NULL)
SELECT d.game_date, d.batter, d.at_bats, d.estimated_ba_using_speedangle, t.teamID
FROM d JOIN t ON t.batter = d.batter AND t.season = year(d.game_date)
"""

BATTED_BALL_QUALITY_SQL = f"""
WITH {_CUR},
b AS (SELECT year(game_date) AS season, unnest(['batter', 'pitcher']) AS role, unnest([batter, pitcher]) AS player,
             launch_speed AS v, launch_angle AS a FROM cur WHERE events IS NOT NULL AND launch_speed IS NOT NULL)
SELECT season, role, player, count(*) AS batted_balls, avg(v) AS avg_exit_velocity, max(v) AS max_exit_velocity,
       count(*) FILTER (WHERE v >= 95) AS hard_hit, count(*) FILTER (WHERE v >= 95) / count(*) AS hard_hit_rate,
       count(*) FILTER (WHERE a BETWEEN 8 AND 32) AS sweet_spot,
       count(*) FILTER (WHERE a BETWEEN 8 AND 32) / count(*) AS sweet_spot_rate
FROM b GROUP BY ALL
"""


# Results of a plate appearance that are no official at-bat.
NOT_AT_BAT = ["walk", "intent_walk", "hit_by_pitch", "sac_fly", "sac_bunt", "catcher_interf"]


def batter_season_metrics(current: DataFrame) -> DataFrame:
    """Per season and batter, all teams together: plate appearances with a result,
    and the usual rates from them, unrounded, null without a divisor."""
    event = F.col("events")
    counts = (current.where(event.isNotNull()).groupBy(season_of("game_date").alias("season"), "batter").agg(
        F.count(F.lit(1)).alias("pa"), F.count_if(~event.isin(*NOT_AT_BAT)).alias("at_bats"),
        F.count_if(event.isin(*HIT_EVENTS)).alias("hits"),
        F.sum(F.coalesce(F.array_position(F.lit(HIT_EVENTS), event), F.lit(0))).alias("total_bases"),
        F.count_if(event.isin("walk", "intent_walk")).alias("walks"), F.count_if(event == "hit_by_pitch").alias("hit"),
        F.count_if(event == "sac_fly").alias("flies"), F.count_if(event == "home_run").alias("homers"),
        F.count_if(event.isin(*STRIKEOUT_EVENTS)).alias("strikeouts")))
    rates = {"batting_average": "try_divide(hits, at_bats)",
             "on_base": "try_divide(hits + walks + hit, at_bats + walks + hit + flies)",
             "slugging": "try_divide(total_bases, at_bats)",
             "babip": "try_divide(hits - homers, at_bats - strikeouts - homers + flies)"}
    return counts.select("season", "batter", "pa", "at_bats", "hits", "total_bases", "walks",
                         *[F.expr(rate).alias(name) for name, rate in rates.items()])


BATTER_SEASON_METRICS_SQL = f"""
WITH {_CUR},
c AS (SELECT year(game_date) AS season, batter, count(*) AS pa,
             count(*) FILTER (WHERE events NOT IN ({", ".join(f"'{e}'" for e in NOT_AT_BAT)})) AS ab,
             count(*) FILTER (WHERE events IN ('single', 'double', 'triple', 'home_run')) AS h,
             coalesce(sum(CASE events WHEN 'single' THEN 1 WHEN 'double' THEN 2 WHEN 'triple' THEN 3 WHEN 'home_run' THEN 4 END), 0) AS tb,
             count(*) FILTER (WHERE events IN ('walk', 'intent_walk')) AS w, count(*) FILTER (WHERE events = 'hit_by_pitch') AS hb,
             count(*) FILTER (WHERE events = 'sac_fly') AS sf, count(*) FILTER (WHERE events = 'home_run') AS hr,
             count(*) FILTER (WHERE events IN ('strikeout', 'strikeout_double_play')) AS so
      FROM cur WHERE events IS NOT NULL GROUP BY ALL)
SELECT season, batter, pa, ab AS at_bats, h AS hits, CAST(tb AS BIGINT) AS total_bases, w AS walks, h / nullif(ab, 0) AS batting_average,
       (h + w + hb) / nullif(ab + w + hb + sf, 0) AS on_base, tb / nullif(ab, 0) AS slugging,
       (h - hr) / nullif(ab - so - hr + sf, 0) AS babip FROM c
"""
