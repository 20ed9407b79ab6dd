"""Validation of landed pitch rows.

A row is kept for analysis only when its identifying fields are present and
its numbers are plausible. Every rejected row carries the first rule it
breaks, so the quarantine can be reviewed and the feed fixed at its source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import XBA
from pitchframe.operators.versions import CURRENT_PITCHES_CTE as _CUR
from pitchframe.operators.versions import whole_games

REQUIRED = ["game_pk", "game_date", "batter", "pitcher", "at_bat_number", "pitch_number",
            "updated_at"]
QUARANTINE_COLUMNS = ["game_pk", "at_bat_number", "pitch_number", "updated_at", "reason"]


def rejection_reason() -> Column:
    """The first failed rule as text, NULL for a valid row.

    Rules in order: a required field is missing; an at-bat, pitch or inning
    number below 1 (or no inning); a half-inning other than exactly 'Top' or
    'Bot'; an xBA outside [0, 1]. Expects NaN already read as NULL.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED])
    bad_number = ((F.col("at_bat_number") < 1) | (F.col("pitch_number") < 1)
                  | F.col("inning").isNull() | (F.col("inning") < 1))
    bad_half = ~F.coalesce(F.col("inning_topbot").isin("Top", "Bot"), F.lit(False))
    bad_xba = F.coalesce((F.col(XBA) < 0) | (F.col(XBA) > 1), F.lit(False))
    return (F.when(missing, F.lit("missing_key"))
            .when(bad_number, F.lit("bad_number"))
            .when(bad_half, F.lit("bad_half"))
            .when(bad_xba, F.lit("bad_xba")))


def with_reason(pitches: DataFrame) -> DataFrame:
    return pitches.withColumn("reason", rejection_reason())


def valid_rows(pitches: DataFrame) -> DataFrame:
    """Every valid row, repeats included."""
    return pitches.where(rejection_reason().isNull())


def valid_pitches(pitches: DataFrame) -> DataFrame:
    """Distinct valid rows; different versions of a pitch all stay."""
    return valid_rows(pitches).dropDuplicates()


def rejected_pitches(pitches: DataFrame) -> DataFrame:
    """Distinct failing rows, every column kept, with their reason."""
    return with_reason(pitches).where(F.col("reason").isNotNull()).dropDuplicates()


def quarantine_report(rejected: DataFrame) -> DataFrame:
    """Key columns and reason of each distinct failing row."""
    return rejected.dropDuplicates().select(*QUARANTINE_COLUMNS)


def game_feed_gaps(pitches: DataFrame) -> DataFrame:
    """Per game, what the feed delivered (rows, repeats, corrected pitches) and
    what it lacks: numbers missing among at-bats and among their pitches, and
    at-bats whose current pitches hold no result.

    Each game's rows are brought together and sorted once. Among the rows of its pitch,
    each then shows whether it begins a version and whether it is the current one.
    Memory holds the sorted rows and the sums of at-bats."""
    of_pitch = Window.partitionBy("game_pk", "at_bat_number", "pitch_number").orderBy("updated_at", "ended")
    version, first, current = F.struct("updated_at"), F.lag(F.lit(True)).over(of_pitch).isNull(), F.lead(F.lit(True)).over(of_pitch).isNull()
    rows = (whole_games(pitches.select("game_pk", "at_bat_number", "pitch_number", "updated_at",
                                       F.col("events").isNotNull().alias("ended")))
            .select("game_pk", "at_bat_number", "pitch_number", "ended", first.alias("first"), current.alias("current"),
                    (~F.lag(version).over(of_pitch).eqNullSafe(version)).alias("new_version"),
                    (~F.first(version).over(of_pitch).eqNullSafe(version)).alias("later_version")))
    at_bats = rows.groupBy("game_pk", "at_bat_number").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("new_version").alias("versions"), F.count_if("first").alias("pitches"),
        F.count_if(F.col("current") & F.col("later_version")).alias("corrected"),
        F.max(F.col("current") & F.col("ended")).alias("ended"),
        (F.greatest(F.max("pitch_number"), F.lit(0)) - F.count_if(F.col("first") & (F.col("pitch_number") > 0))).alias("missing"))
    return at_bats.groupBy("game_pk").agg(
        F.sum("rows").alias("delivered_rows"), (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.sum("pitches").alias("pitches"), F.sum("corrected").alias("corrected_pitches"),
        (F.greatest(F.max("at_bat_number"), F.lit(0)) - F.count_if(F.col("at_bat_number") > 0)).alias("missing_at_bats"),
        F.sum("missing").alias("missing_pitches"), F.count_if(~F.col("ended")).alias("open_at_bats"))


# Reference SQL (DuckDB).
_REASON = """CASE
  WHEN game_pk IS NULL OR game_date IS NULL OR batter IS NULL OR pitcher IS NULL
       OR at_bat_number IS NULL OR pitch_number IS NULL OR updated_at IS NULL THEN 'missing_key'
  WHEN at_bat_number < 1 OR pitch_number < 1 OR inning IS NULL OR inning < 1 THEN 'bad_number'
  WHEN inning_topbot IS NULL OR inning_topbot NOT IN ('Top', 'Bot') THEN 'bad_half'
  WHEN estimated_ba_using_speedangle < 0 OR estimated_ba_using_speedangle > 1 THEN 'bad_xba'
END"""

LAND_PITCHES_SQL = f"""
WITH {_CUR}
SELECT DISTINCT * FROM px WHERE ({_REASON}) IS NULL
"""

PITCH_QUARANTINE_SQL = f"""
WITH {_CUR},
bad AS (SELECT DISTINCT *, {_REASON} AS reason FROM px)
SELECT game_pk, at_bat_number, pitch_number, updated_at, reason FROM bad WHERE reason IS NOT NULL
"""

GAME_FEED_GAPS_SQL = f"""
WITH {_CUR},
d AS (SELECT game_pk, count(*) AS delivered_rows,
             count(*) - count(DISTINCT (at_bat_number, pitch_number, updated_at)) AS repeated_rows,
             count(DISTINCT (at_bat_number, pitch_number)) AS pitches,
             greatest(max(at_bat_number), 0)
             - count(DISTINCT CASE WHEN at_bat_number > 0 THEN at_bat_number END) AS missing_at_bats
      FROM px GROUP BY game_pk),
c AS (SELECT game_pk, count(*) AS n FROM (SELECT game_pk FROM px GROUP BY game_pk, at_bat_number, pitch_number
      HAVING count(DISTINCT updated_at) > 1) GROUP BY game_pk),
m AS (SELECT game_pk, at_bat_number, greatest(max(pitch_number), 0)
             - count(DISTINCT CASE WHEN pitch_number > 0 THEN pitch_number END) AS gaps FROM px GROUP BY ALL),
o AS (SELECT game_pk, at_bat_number, CASE WHEN count(events) = 0 THEN 1 ELSE 0 END AS o FROM cur GROUP BY ALL),
s AS (SELECT game_pk, sum(gaps) AS gaps, sum(o) AS o FROM m JOIN o USING (game_pk, at_bat_number) GROUP BY game_pk)
SELECT game_pk, delivered_rows, repeated_rows, pitches, coalesce(c.n, 0) AS corrected_pitches, missing_at_bats,
       CAST(s.gaps AS BIGINT) AS missing_pitches, CAST(s.o AS BIGINT) AS open_at_bats
FROM d LEFT JOIN c USING (game_pk) JOIN s USING (game_pk)
"""
