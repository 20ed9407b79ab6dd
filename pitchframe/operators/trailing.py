"""Trailing form: what a player did in the N days before a game.

The window of a game on day D is [D - N, D - 1]; the game's own day is
excluded, so a doubleheader's first game never leaks into the second.

Plan, designed for many seasons of pitches:

1. History is reduced to one row per (player, day) holding that day's plate
   appearances, plus one row per (player, day, xBA value) holding how often the
   value occurred. Counts add up and a median over value counts is exact, so
   nothing is lost; the histogram is bounded by the number of distinct xBA
   values (three decimals), however many pitches a hot player has.
2. Each target row (game, side, player, as-of day) carries its own keys
   through the join, so no join back to the targets is needed and the
   target plan is computed once.
3. The range join is an equi-join on (player, bucket) with
   ``bucket = floor(unix_date / N)``; a target's window touches at most two
   buckets, so each target meets at most 2N days of history instead of the
   player's whole career. The exact ``between`` stays as a join condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import TOP, XBA, at_bat_key, batting_side, slot_label
from pitchframe.operators.games import HEADER_COLUMNS, game_headers
from pitchframe.operators.versions import CURRENT_PITCHES_CTE as _CUR
from pitchframe.session import materialize

WINDOW_DAYS = 28
SLOTS = 9
RANK_LIMIT = 10


def player_days(current: DataFrame, player_col: str, per_game: bool = False) -> DataFrame:
    """History per (player, day): a plate-appearance row (``pa``) and one row
    per distinct non-null xBA value with its count ``n``. PAs are distinct
    at-bat numbers per day, or per game with ``per_game``."""
    base = current.select(F.col(player_col).alias("player"), "game_date", "game_pk",
                          "at_bat_number", F.col(XBA).alias("xba"))
    pa_rows = (base.groupBy("player", "game_date")
               .agg(F.count_distinct(at_bat_key(per_game)).alias("pa"))
               .select("player", "game_date", "pa",
                       F.lit(None).cast("double").alias("xba"),
                       F.lit(None).cast("long").alias("n")))
    value_rows = (base.where(F.col("xba").isNotNull())
                  .groupBy("player", "game_date", "xba")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select("player", "game_date", F.lit(None).cast("long").alias("pa"),
                          "xba", "n"))
    return pa_rows.unionByName(value_rows)


def trailing_window(history_days: DataFrame, targets: DataFrame,
                    window_days: int = WINDOW_DAYS, known: Column | None = None) -> DataFrame:
    """Window measures for every row of ``targets``.

    ``targets`` holds ``player`` and ``as_of`` plus any columns that identify
    the row (game, side); they pass through, so the caller needs no join
    back. Adds ``pa, n_xba, xba`` where ``xba`` is the exact median of the
    window's xBA values (even count: mean of the middle two), NULL when
    there is none; players without history get 0 counts. ``known`` can restrict
    the history that a target sees, by columns of both.
    """
    keys = targets.columns
    w = F.lit(window_days)
    t = (targets.withColumn("_lo", F.date_sub("as_of", window_days))
         .withColumn("_hi", F.date_sub("as_of", 1))
         .withColumn("_bucket", F.explode(F.sequence(
             F.floor(F.unix_date("_lo") / w), F.floor(F.unix_date("_hi") / w)))))
    h = (history_days.withColumn("_h_bucket", F.floor(F.unix_date("game_date") / w))
         .withColumnRenamed("player", "_h_player"))
    joined = t.join(
        h,
        (t.player == h._h_player) & (t._bucket == h._h_bucket)
        & h.game_date.between(t._lo, t._hi) & (F.lit(True) if known is None else known),
        "left")
    return (joined.groupBy(*keys)
            .agg(F.coalesce(F.sum("pa"), F.lit(0)).cast("long").alias("pa"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_xba"),
                 F.percentile(F.col("xba"), F.lit(0.5), F.col("n")).alias("xba")))


def starters_with_dates(current: DataFrame) -> DataFrame:
    """(game_pk, game_date, side, pitcher) of each game's starters."""
    first = current.where((F.col("inning") == 1) & F.col("inning_topbot").isin("Top", "Bot"))
    return (first
            .withColumn("side", F.when(F.col("inning_topbot") == TOP, F.lit("home"))
                        .otherwise(F.lit("away")))
            .groupBy("game_pk", "game_date", "side")
            .agg(F.min_by("pitcher", F.struct("at_bat_number", "pitch_number")).alias("pitcher")))


def pitcher_trailing_xba(target_pitches: DataFrame, history: DataFrame | None = None,
                         window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per game and side, the starter's xBA count and median allowed over the
    window, from current pitches of any game."""
    history = target_pitches if history is None else history
    targets = starters_with_dates(target_pitches).select(
        "game_pk", "side", F.col("pitcher").alias("player"), F.col("game_date").alias("as_of"))
    return (trailing_window(player_days(history, "pitcher"), targets, window_days)
            .select("game_pk", "side", F.col("player").alias("pitcher"), "n_xba",
                    F.col("xba").alias("xba_28d")))


def lineups_with_dates(pitches: DataFrame) -> DataFrame:
    """(game_pk, game_date, side, batter) of everyone who batted."""
    return (pitches.select("game_pk", "game_date", batting_side().alias("side"), "batter")
            .where(F.col("side").isNotNull())
            .distinct())


def batter_trailing_form(lineup_pitches: DataFrame, history: DataFrame,
                         window_days: int = WINDOW_DAYS, per_game: bool = False) -> DataFrame:
    """For every lineup batter of every game: window PAs (distinct date and
    at-bat number, or game and at-bat number with ``per_game``) and median
    xBA."""
    targets = lineups_with_dates(lineup_pitches).select(
        "game_pk", "side", F.col("batter").alias("player"), F.col("game_date").alias("as_of"))
    return (trailing_window(player_days(history, "batter", per_game), targets, window_days)
            .select("game_pk", "side", F.col("player").alias("batter"),
                    F.col("pa").alias("pa_28d"), F.col("xba").alias("xba_28d")))


def _ranked_by_pa(form: DataFrame, limit: int) -> DataFrame:
    """Rows of ``form`` whose average rank by window PAs, descending, is
    below ``limit``, with that rank as ``avg_rank``. Both windows partition
    by one game side, a few dozen rows at most, and share one shuffle."""
    by_pa = Window.partitionBy("game_pk", "side").orderBy(F.col("pa_28d").desc())
    peers = Window.partitionBy("game_pk", "side", "pa_28d")
    avg_rank = (F.rank().over(by_pa).cast("double")
                + (F.count(F.lit(1)).over(peers) - 1).cast("double") / 2.0)
    return (form.where(F.col("pa_28d") >= 1)
            .withColumn("avg_rank", avg_rank)
            .where(F.col("avg_rank") < limit))


def top_batters_by_pa(form: DataFrame, limit: int = RANK_LIMIT) -> DataFrame:
    """Batters whose average rank by window PAs, descending, is below ``limit``.

    Ties share the mean of their positions, so two batters tied for ninth
    both stay (rank 9.5) and three tied for eighth all go (rank 9); between
    0 and 2 * (limit - 1) batters survive.
    """
    return _ranked_by_pa(form, limit).select("game_pk", "side", "batter", "pa_28d", "avg_rank")


def lineup_slot_ranks(form: DataFrame, limit: int = RANK_LIMIT) -> DataFrame:
    """Kept top batters with a window median, ranked 1, 2, ... by the median
    rounded to 6 places (descending), then batter ID; labelled 'home3' etc.

    Rounding before ranking makes engines agree on ties that differ only in
    the last bits of a floating-point mean. Selection and ranking are
    windows over the same game side, so the form is computed once.
    """
    kept = _ranked_by_pa(form, limit).where(F.col("xba_28d").isNotNull())
    order = Window.partitionBy("game_pk", "side").orderBy(
        F.round("xba_28d", 6).desc(), F.col("batter").asc())
    return (kept.withColumn("rank", F.row_number().over(order))
            .select("game_pk", "side", "rank", slot_label(F.col("side"), F.col("rank")).alias("slot"),
                    "batter", "xba_28d"))


FEATURE_COLUMNS = (["homeP_xBA_4weeks", "awayP_xBA_4weeks"]
                   + [f"home{i}" for i in range(1, SLOTS + 1)]
                   + [f"away{i}" for i in range(1, SLOTS + 1)])


def game_features(target_pitches: DataFrame, history: DataFrame | None = None,
                  window_days: int = WINDOW_DAYS, slots: int = SLOTS,
                  per_game: bool = False) -> DataFrame:
    """One pre-game feature row per game of ``target_pitches``.

    ``target_pitches`` are the current pitches of the games to describe (their
    starters and lineups); ``history`` the current pitches to measure form on,
    by default the same frame. Every game keeps its row; missing history gives
    NULL features.
    """
    history = target_pitches if history is None else history
    form = batter_trailing_form(target_pitches, history, window_days, per_game)
    return _features(target_pitches, history, form, window_days, slots)


def _features(target_pitches: DataFrame, history: DataFrame, form: DataFrame, window_days: int = WINDOW_DAYS,
              slots: int = SLOTS) -> DataFrame:
    """The feature rows, given the lineups' form."""
    return features_of(game_headers(target_pitches), pitcher_trailing_xba(target_pitches, history, window_days), form, slots)


def features_of(games: DataFrame, starters: DataFrame, form: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One wide row per game of ``games``, from its starters' form (``game_pk, side,
    xba_28d``) and its batters' (as :func:`batter_trailing_form` gives it)."""
    starters = starters.select("game_pk",
                               F.when(F.col("side") == "home", F.lit("homeP_xBA_4weeks"))
                               .otherwise(F.lit("awayP_xBA_4weeks")).alias("feature"),
                               F.col("xba_28d").alias("value"))
    slotted = (lineup_slot_ranks(form).where(F.col("rank") <= slots)
               .select("game_pk", F.col("slot").alias("feature"), F.col("xba_28d").alias("value")))
    return pivot_lineup_slots(games, starters.unionByName(slotted), slots)


def game_features_per_game(current: DataFrame) -> DataFrame:
    """The feature rows with window PAs counted per game, so that both games of a
    doubleheader count in full, and each side's summed window PAs of the batters
    ranked by them. The form is computed once and stored, a few dozen rows a game."""
    form = materialize(batter_trailing_form(current, current, per_game=True))
    sides = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col("pa_28d"))), F.lit(0)).alias(f"{side}_pa_4weeks")
             for side in ("home", "away")]
    kept = _ranked_by_pa(form, RANK_LIMIT).groupBy("game_pk").agg(*sides)
    return _features(current, current, form).join(kept, "game_pk", "left").fillna(
        0, subset=["home_pa_4weeks", "away_pa_4weeks"])


def pivot_lineup_slots(headers: DataFrame, long: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Long ``(game_pk, feature, value)`` rows to one wide row per game of
    ``headers``: both starter columns, then ``home1..`` and ``away1..`` up to
    ``slots``, NULL where a slot is empty. The labels are fixed, so the pivot
    is one grouped aggregate with no pass to discover them."""
    names = (["homeP_xBA_4weeks", "awayP_xBA_4weeks"]
             + [f"home{i}" for i in range(1, slots + 1)]
             + [f"away{i}" for i in range(1, slots + 1)])
    wide = (long.groupBy("game_pk")
            .agg(*[F.max(F.when(F.col("feature") == n, F.col("value"))).alias(n) for n in names]))
    return headers.join(wide, "game_pk", "left").select(*HEADER_COLUMNS, *names)


# Reference SQL (DuckDB): the same measures by a plain range join over pitch
# rows, without day reduction or buckets. ``_form_ctes`` builds the shared
# steps; each query selects from them.
def _form_ctes(window_days: int = WINDOW_DAYS, rank_limit: int = RANK_LIMIT, at_bat_of: str = "game_date") -> str:
    return f"""{_CUR},
st AS (SELECT game_pk, game_date, side, pitcher FROM (
         SELECT game_pk, game_date, CASE WHEN inning_topbot = 'Top' THEN 'home' ELSE 'away' END AS side,
                pitcher, row_number() OVER (PARTITION BY game_pk, inning_topbot
                                            ORDER BY at_bat_number, pitch_number) AS rn
         FROM cur WHERE inning = 1 AND inning_topbot IN ('Top', 'Bot')) WHERE rn = 1),
ptx AS (SELECT s.game_pk, s.side, s.pitcher, count(c.estimated_ba_using_speedangle) AS n_xba,
               median(c.estimated_ba_using_speedangle) AS xba_28d
        FROM st s LEFT JOIN cur c ON c.pitcher = s.pitcher
             AND c.game_date BETWEEN s.game_date - {window_days} AND s.game_date - 1
        GROUP BY s.game_pk, s.side, s.pitcher),
lu AS (SELECT DISTINCT game_pk, game_date,
              CASE WHEN inning_topbot = 'Bot' THEN 'home' ELSE 'away' END AS side, batter
       FROM cur WHERE inning_topbot IN ('Top', 'Bot')),
bf AS (SELECT l.game_pk, l.side, l.batter,
              count(DISTINCT CASE WHEN c.game_date IS NOT NULL
                    THEN CAST(c.{at_bat_of} AS VARCHAR) || '#' || CAST(c.at_bat_number AS VARCHAR) END) AS pa_28d,
              median(c.estimated_ba_using_speedangle) AS xba_28d
       FROM lu l LEFT JOIN cur c ON c.batter = l.batter
            AND c.game_date BETWEEN l.game_date - {window_days} AND l.game_date - 1
       GROUP BY l.game_pk, l.side, l.batter),
tb AS (SELECT game_pk, side, batter, pa_28d,
              CAST(rank() OVER (PARTITION BY game_pk, side ORDER BY pa_28d DESC) AS DOUBLE)
              + (count(*) OVER (PARTITION BY game_pk, side, pa_28d) - 1) / 2.0 AS avg_rank
       FROM bf WHERE pa_28d >= 1),
tk AS (SELECT * FROM tb WHERE avg_rank < {rank_limit}),
sl AS (SELECT b.game_pk, b.side,
              CAST(row_number() OVER (PARTITION BY b.game_pk, b.side
                                      ORDER BY round(b.xba_28d, 6) DESC, b.batter) AS INTEGER) AS rank,
              b.batter, b.xba_28d
       FROM bf b JOIN tk USING (game_pk, side, batter) WHERE b.xba_28d IS NOT NULL),
hdr AS (SELECT DISTINCT game_pk, game_date, home_team, away_team FROM cur),
feat AS (SELECT game_pk, CASE WHEN side = 'home' THEN 'homeP_xBA_4weeks' ELSE 'awayP_xBA_4weeks' END AS f,
                xba_28d AS v FROM ptx
         UNION ALL
         SELECT game_pk, side || CAST(rank AS VARCHAR) AS f, xba_28d AS v FROM sl WHERE rank <= {SLOTS}),
gf AS (SELECT h.game_pk, h.game_date, h.home_team, h.away_team,
              {", ".join(f"max(v) FILTER (WHERE f = '{n}') AS {n}" for n in FEATURE_COLUMNS)}
       FROM hdr h LEFT JOIN feat USING (game_pk)
       GROUP BY h.game_pk, h.game_date, h.home_team, h.away_team)"""


PITCHER_TRAILING_XBA_SQL = f"WITH {_form_ctes()} SELECT game_pk, side, pitcher, n_xba, xba_28d FROM ptx"
BATTER_TRAILING_FORM_SQL = f"WITH {_form_ctes()} SELECT game_pk, side, batter, pa_28d, xba_28d FROM bf"
TOP_BATTERS_BY_PA_SQL = f"WITH {_form_ctes()} SELECT game_pk, side, batter, pa_28d, avg_rank FROM tk"
LINEUP_SLOT_RANKS_SQL = (f"WITH {_form_ctes()} SELECT game_pk, side, rank, "
                         "side || CAST(rank AS VARCHAR) AS slot, batter, xba_28d FROM sl")
GAME_FEATURES_SQL = f"WITH {_form_ctes()} SELECT * FROM gf"
GAME_FEATURES_PER_GAME_SQL = f"""WITH {_form_ctes(at_bat_of="game_pk")},
pa AS (SELECT game_pk, sum(pa_28d) FILTER (WHERE side = 'home') AS h, sum(pa_28d) FILTER (WHERE side = 'away') AS a
       FROM tk GROUP BY game_pk)
SELECT gf.*, CAST(coalesce(pa.h, 0) AS BIGINT) AS home_pa_4weeks, CAST(coalesce(pa.a, 0) AS BIGINT) AS away_pa_4weeks
FROM gf LEFT JOIN pa USING (game_pk)"""
TEAM_DAY_FEATURES_SQL = f"""WITH {_form_ctes()},
p AS (SELECT arg_max(home_team, game_pk) AS t, arg_max(game_date, game_pk) AS d FROM pitches)
SELECT gf.* FROM gf, p WHERE gf.game_date = p.d AND (gf.home_team = p.t OR gf.away_team = p.t)"""
