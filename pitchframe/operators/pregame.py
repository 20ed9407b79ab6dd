"""Feature rows for games that have not been played: from the betting lines'
listed starters and each team's latest earlier lineup.

Each team's earlier games are looked up as of the game's day. Lines and games of a
team are put in one order of days, a day's lines before its games, and the last
game before a line is carried forward to it. So a line meets one game and not the
team's whole history, and no pitch of the day itself or later can reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import batting_side
from pitchframe.operators.lines import clean_team, line_date, listed_name, team_starts
from pitchframe.operators.trailing import (FEATURE_COLUMNS, WINDOW_DAYS, features_of, player_days, trailing_window,
                                           _form_ctes)
from pitchframe.session import materialize

# A line's game is keyed by its day and the home row's rotation number, as one long.
_DAY_UNIT = 1 << 32


def line_games(lines: DataFrame) -> DataFrame:
    """The games of the betting lines, repeats once: a home row and the visitors'
    row one rotation number below. ``game_pk`` is made from the day and ``Rot``."""
    rows = lines.select("season", "Date", "Rot", "VH", line_date().alias("game_date"), clean_team().alias("team"),
                        "Pitcher").dropDuplicates(["season", "Date", "Rot"])
    away = rows.where("VH = 'V'").select("season", "Date", (F.col("Rot") + 1).alias("Rot"), F.col("team").alias("away_team"),
                                         F.col("Pitcher").alias("away_listed"))
    return (rows.where("VH = 'H'").join(away, ["season", "Date", "Rot"])
            .select((F.unix_date("game_date").cast("long") * _DAY_UNIT + F.col("Rot")).alias("game_pk"), "game_date", "Rot",
                    F.col("team").alias("home_team"), "away_team", F.col("Pitcher").alias("home_listed"), "away_listed"))


def latest_before(lines: DataFrame, games: DataFrame, by: list[str], value: str) -> DataFrame:
    """``lines`` with ``value`` of the latest of ``games`` on an earlier day that is
    equal in ``by``; on one day the game with the greatest ``game_pk`` is the latest."""
    both = (lines.withColumns({"_order": F.lit(0).cast("long"), "_value": F.lit(None).cast(games.schema[value].dataType)})
            .unionByName(games.select(*by, "game_date", F.col("game_pk").alias("_order"), F.col(value).alias("_value")),
                         allowMissingColumns=True))
    # A game's number is above 0, so a day's games come after its lines.
    earlier = Window.partitionBy(*by).orderBy("game_date", "_order").rowsBetween(Window.unboundedPreceding, -1)
    return (both.withColumn(value, F.last("_value", ignorenulls=True).over(earlier))
            .where(F.col("_order") == 0).drop("_order", "_value"))


def listed_starters(sides: DataFrame, starts: DataFrame) -> DataFrame:
    """``sides`` with ``pitcher``: the team's latest earlier starter that fits the
    listed name and hand. Names are first matched once per team, then looked up."""
    name, hand = listed_name(F.col("listed"))
    sides = sides.withColumns({"_name": name, "_hand": hand}).drop("listed")
    wanted = sides.where(F.col("_name").isNotNull()).select("Team", "_name", "_hand").distinct()
    known = starts.where(F.col("pitcher").isNotNull()).select("Team", "_surname", F.col("_throws").alias("_hand")).distinct()
    fits = wanted.join(known, ["Team", "_hand"]).where(F.startswith("_surname", "_name"))
    own = (starts.withColumnRenamed("_throws", "_hand").join(fits, ["Team", "_surname", "_hand"])
           .select("Team", "_name", "_hand", "game_date", "game_pk", "pitcher"))
    return latest_before(sides, own, ["Team", "_name", "_hand"], "pitcher").drop("_name", "_hand")


def pregame_features(current: DataFrame, lines: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """One feature row per game that has a betting line, played or not:
    ``game_date, Rot, home_team, away_team`` and the columns of the game features."""
    games = materialize(line_games(lines))
    side = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_team").alias("Team"),
                                        F.col(f"{s}_listed").alias("listed")) for s in ("home", "away")])).alias("s")
    sides = games.select(F.col("game_pk").alias("line"), "game_date", side).select("line", "game_date", "s.*")
    starts = materialize(team_starts(current))
    played = starts.withColumn("lineup", F.struct("game_pk", F.col("side").alias("lineup_side")))
    lineup = current.select(F.col("game_pk").alias("played"), batting_side().alias("lineup_side"), "batter").distinct()
    batters = (latest_before(sides.drop("listed"), played, ["Team"], "lineup")
               .select("line", "game_date", "side", F.col("lineup.game_pk").alias("played"), "lineup.lineup_side")
               .join(lineup, ["played", "lineup_side"]))

    def targets(rows: DataFrame, player: str) -> DataFrame:
        return rows.select(F.col("line").alias("game_pk"), "side", F.col(player).alias("player"),
                           F.col("game_date").alias("as_of"))

    form = trailing_window(player_days(current, "batter"), targets(batters, "batter"), window_days).select(
        "game_pk", "side", F.col("player").alias("batter"), F.col("pa").alias("pa_28d"), F.col("xba").alias("xba_28d"))
    starters = listed_starters(sides, starts).where(F.col("pitcher").isNotNull())
    allowed = trailing_window(player_days(current, "pitcher"), targets(starters, "pitcher"), window_days).select(
        "game_pk", "side", F.col("xba").alias("xba_28d"))
    return features_of(games, allowed, form).withColumn("Rot", (F.col("game_pk") % _DAY_UNIT).cast("int")).select(
        "game_date", "Rot", "home_team", "away_team", *FEATURE_COLUMNS)


# Reference SQL (DuckDB): every earlier game of a team is compared with every line.
PREGAME_FEATURES_SQL = f"""
WITH {_form_ctes()},
bl AS (SELECT DISTINCT ON (season, Date, Rot) season, Date, Rot, VH, make_date(season, Date // 100, Date % 100) AS d,
              upper(trim(Team)) AS team, nullif(regexp_extract(Pitcher, '^(.+)-([^-]*)$', 1), '') AS n,
              regexp_extract(Pitcher, '^(.+)-([^-]*)$', 2) AS h FROM betting_lines),
lg AS (SELECT h.d, h.Rot, h.team AS home_team, v.team AS away_team, h.n AS hn, h.h AS hh, v.n AS vn, v.h AS vh
       FROM bl h JOIN bl v ON h.VH = 'H' AND v.VH = 'V' AND h.season = v.season AND h.Date = v.Date AND v.Rot = h.Rot - 1),
ls AS (SELECT d, Rot, 'home' AS side, home_team AS team, hn AS n, hh AS h FROM lg
       UNION ALL SELECT d, Rot, 'away', away_team, vn, vh FROM lg),
tg AS (SELECT DISTINCT game_pk, game_date, 'home' AS gside, home_team AS team FROM cur
       UNION SELECT DISTINCT game_pk, game_date, 'away', away_team FROM cur),
fp AS (SELECT game_pk, CASE inning_topbot WHEN 'Top' THEN 'home' ELSE 'away' END AS gside,
              arg_min({{'p': pitcher, 's': upper(regexp_replace(split_part(player_name, ',', 1), '\\s', '', 'g')),
                       't': p_throws}}, at_bat_number * 1000 + pitch_number) AS f
       FROM cur WHERE inning = 1 AND inning_topbot IN ('Top', 'Bot') GROUP BY ALL),
ll AS (SELECT DISTINCT ON (d, Rot, side) d, Rot, side, game_pk, gside FROM ls JOIN tg USING (team)
       WHERE tg.game_date < d ORDER BY d, Rot, side, tg.game_date DESC, game_pk DESC),
lp AS (SELECT DISTINCT ON (d, Rot, side) d, Rot, side, f.p AS pitcher
       FROM ls JOIN tg USING (team) JOIN fp USING (game_pk, gside)
       WHERE tg.game_date < d AND starts_with(f.s, n) AND f.t = h ORDER BY d, Rot, side, tg.game_date DESC, game_pk DESC),
px2 AS (SELECT d, Rot, side, median(c.estimated_ba_using_speedangle) AS v FROM lp LEFT JOIN cur c
        ON c.pitcher = lp.pitcher AND c.game_date BETWEEN d - 28 AND d - 1 GROUP BY ALL),
lb AS (SELECT DISTINCT d, Rot, ll.side, batter FROM ll JOIN lu ON lu.game_pk = ll.game_pk AND lu.side = ll.gside),
f2 AS (SELECT d, Rot, side, lb.batter, count(DISTINCT CAST(c.game_date AS VARCHAR) || '#' || CAST(c.at_bat_number AS VARCHAR)) AS pa,
              median(c.estimated_ba_using_speedangle) AS v
       FROM lb JOIN cur c ON c.batter = lb.batter AND c.game_date BETWEEN d - 28 AND d - 1 GROUP BY ALL),
r2 AS (SELECT *, rank() OVER (PARTITION BY d, Rot, side ORDER BY pa DESC)
                 + (count(*) OVER (PARTITION BY d, Rot, side, pa) - 1) / 2.0 AS r FROM f2),
s2 AS (SELECT d, Rot, side || row_number() OVER (PARTITION BY d, Rot, side ORDER BY round(v, 6) DESC, batter) AS f, v
       FROM r2 WHERE r < 10 AND v IS NOT NULL
       UNION ALL SELECT d, Rot, side || 'P_xBA_4weeks', v FROM px2)
SELECT lg.d AS game_date, lg.Rot, home_team, away_team,
       {", ".join(f"max(v) FILTER (WHERE f = '{n}') AS {n}" for n in FEATURE_COLUMNS)}
FROM lg LEFT JOIN s2 ON s2.d = lg.d AND s2.Rot = lg.Rot GROUP BY ALL
"""
