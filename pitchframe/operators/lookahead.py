"""Pre-game features that later deliveries changed. A back test on these would use
what nobody knew before the game.

Every version of a pitch is known from its first delivery until a later version
arrives. Nearly all are final before the next day's games begin; these are reduced to
one row per player, day and value, as in the ordinary features. Only the others keep
their times, and are compared with the start of each game that could have used them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import XBA
from pitchframe.operators.games import game_headers
from pitchframe.operators.trailing import (FEATURE_COLUMNS, _form_ctes, features_of, game_features, lineups_with_dates,
                                           starters_with_dates, trailing_window)
from pitchframe.operators.versions import whole_games
from pitchframe.session import materialize
from pitchframe.sources.tables import PITCH_KEY

TOLERANCE = 1e-6


def game_starts(deliveries: DataFrame) -> DataFrame:
    """``game_pk, begins``: the first delivery of every game."""
    return deliveries.groupBy("game_pk").agg(F.min("published_at").alias("begins"))


def known_versions(pitches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """All versions that were ever the latest known of their pitch, with ``known_from``
    and ``known_to``, null for good. A game that begins after the one and no later than
    the other knows this version. ``final`` marks the latest version of a pitch, which is
    kept even when no delivery has it, with a null ``known_from``.

    Pitches and deliveries of a game are brought together once, for all steps."""
    version = [*PITCH_KEY, "updated_at"]
    rows = pitches.select(*version, F.struct(*[c for c in pitches.columns if c not in version]).alias("pitch")).unionByName(
        deliveries.select(*version, "published_at"), allowMissingColumns=True)
    versions = whole_games(rows).groupBy(*version).agg(
        F.min("published_at").alias("known_from"), F.any_value("pitch", True).alias("pitch")).where(F.col("pitch").isNotNull())
    # Versions without a delivery come first and count for nothing here.
    arrival = Window.partitionBy(*PITCH_KEY).orderBy("known_from", "updated_at")
    newest = F.max(F.when(F.col("known_from").isNotNull(), F.col("updated_at"))).over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    final = F.col("updated_at") == F.max("updated_at").over(Window.partitionBy(*PITCH_KEY))
    known = F.col("known_from").isNotNull() & (F.col("_newest").isNull() | (F.col("updated_at") > F.col("_newest")))
    kept = versions.withColumns({"_newest": newest, "final": final}).where(known | F.col("final"))
    return kept.select(*version, "pitch.*", "final", "known_from", F.lead("known_from").over(arrival).alias("known_to"))


def known_days(versions: DataFrame, starts: DataFrame, player: str) -> DataFrame:
    """The history per player and day as :func:`trailing.player_days` has it, with the
    times between which it was known; rows known to all later games have none."""
    base = versions.select(F.col(player).alias("player"), "game_date", "at_bat_number", F.col(XBA).alias("xba"), "known_from", "known_to")
    # One row per day: the first start of any later day's game.
    days = starts.groupBy("game_date").agg(F.min("begins").alias("begins")).unionByName(
        versions.select("game_date", F.lit(None).cast("timestamp").alias("begins")).distinct()).groupBy("game_date").agg(
        F.min("begins").alias("begins"))
    later = Window.orderBy("game_date").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("game_date", F.min("begins").over(later).alias("next_game"))

    def timed(rows: DataFrame) -> DataFrame:
        settled = F.col("known_to").isNull() & (F.coalesce(F.col("known_from") < F.col("next_game"), F.lit(True)))
        return rows.join(F.broadcast(days), "game_date").withColumn("known_from", F.when(~settled, F.col("known_from")))

    key = ["player", "game_date", "known_from", "known_to"]
    # A plate appearance is known with the first of its pitches, and stays so.
    appearances = (base.groupBy("player", "game_date", "at_bat_number").agg(F.min("known_from").alias("known_from"))
                   .withColumn("known_to", F.lit(None).cast("timestamp")))
    pa = timed(appearances).groupBy(*key).agg(F.count(F.lit(1)).alias("pa"))
    values = timed(base.where(F.col("xba").isNotNull())).groupBy(*key, "xba").agg(F.count(F.lit(1)).alias("n"))
    return pa.unionByName(values, allowMissingColumns=True)


def feature_lookahead_audit(pitches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``game_pk, feature, game_date, known_value, final_value`` where the feature from
    what had been delivered before the game differs from the final one.

    Starters and lineups are those of the final table; games without a delivery have
    no row."""
    stored = materialize(known_versions(pitches, deliveries))
    current, versions = stored.where("final"), stored.where(F.col("known_from").isNotNull())
    starts = materialize(game_headers(current).join(game_starts(deliveries), "game_pk"))
    known = (F.coalesce(F.col("known_from") < F.col("begins"), F.lit(True))
             & F.coalesce(F.col("begins") <= F.col("known_to"), F.lit(True)))

    def form(players: DataFrame, player: str) -> DataFrame:
        targets = players.join(starts.select("game_pk", "begins"), "game_pk").select(
            "game_pk", "side", F.col(player).alias("player"), F.col("game_date").alias("as_of"), "begins")
        return trailing_window(known_days(versions, starts, player), targets, known=known).select(
            "game_pk", "side", F.col("player").alias(player), F.col("pa").alias("pa_28d"), F.col("xba").alias("xba_28d"))

    before = features_of(starts, form(starters_with_dates(current), "pitcher"), form(lineups_with_dates(current), "batter"))
    final = game_features(current).select("game_pk", F.struct(*FEATURE_COLUMNS).alias("final"))
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("known_value"),
                                        F.col(f"final.{name}").alias("final_value")) for name in FEATURE_COLUMNS])).alias("f")
    differs = ((F.abs(F.col("known_value") - F.col("final_value")) > TOLERANCE)
               | (F.col("known_value").isNull() != F.col("final_value").isNull()))
    return (before.join(final, "game_pk").select("game_pk", "game_date", each).select("game_pk", "f.feature", "game_date",
                                                                                      "f.known_value", "f.final_value")
            .where(differs))


# Reference SQL (DuckDB): each game picks the versions of its whole history anew.
FEATURE_LOOKAHEAD_AUDIT_SQL = f"""
WITH {_form_ctes()},
gs AS (SELECT game_pk, min(published_at) AS t FROM pitch_deliveries GROUP BY ALL),
pv AS (SELECT game_pk, at_bat_number, pitch_number, updated_at, min(published_at) AS t FROM pitch_deliveries GROUP BY ALL),
kn AS (SELECT * FROM (
         SELECT hdr.game_pk AS g, p.*, row_number() OVER (PARTITION BY hdr.game_pk, p.game_pk, p.at_bat_number, p.pitch_number
                                                          ORDER BY p.updated_at DESC) AS k
         FROM hdr JOIN gs USING (game_pk) JOIN px p ON p.game_date BETWEEN hdr.game_date - 28 AND hdr.game_date - 1
         JOIN pv ON pv.game_pk = p.game_pk AND pv.at_bat_number = p.at_bat_number AND pv.pitch_number = p.pitch_number
              AND pv.updated_at = p.updated_at AND pv.t < gs.t) WHERE k = 1),
kp AS (SELECT st.game_pk, side || 'P_xBA_4weeks' AS f, median(kn.estimated_ba_using_speedangle) AS v
       FROM st JOIN kn ON kn.g = st.game_pk AND kn.pitcher = st.pitcher GROUP BY ALL),
kb AS (SELECT lu.game_pk, side, lu.batter, median(kn.estimated_ba_using_speedangle) AS v,
              count(DISTINCT CAST(kn.game_date AS VARCHAR) || '#' || CAST(kn.at_bat_number AS VARCHAR)) AS pa
       FROM lu JOIN kn ON kn.g = lu.game_pk AND kn.batter = lu.batter GROUP BY ALL),
kr AS (SELECT *, rank() OVER (PARTITION BY game_pk, side ORDER BY pa DESC)
                 + (count(*) OVER (PARTITION BY game_pk, side, pa) - 1) / 2.0 AS r FROM kb),
kf AS (SELECT game_pk, side || row_number() OVER (PARTITION BY game_pk, side ORDER BY round(v, 6) DESC, batter) AS f, v
       FROM kr WHERE r < 10 AND v IS NOT NULL UNION ALL SELECT * FROM kp),
ff AS (SELECT * FROM (SELECT game_pk, game_date, unnest([{", ".join(f"'{n}'" for n in FEATURE_COLUMNS)}]) AS feature,
                             unnest([{", ".join(FEATURE_COLUMNS)}]) AS final_value FROM gf JOIN gs USING (game_pk)))
SELECT ff.game_pk, feature, game_date, v AS known_value, final_value FROM ff LEFT JOIN kf ON kf.game_pk = ff.game_pk AND f = feature
WHERE abs(v - final_value) > 0.000001 OR (v IS NULL) <> (final_value IS NULL)
"""
