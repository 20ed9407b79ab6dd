"""Pitcher-versus-batter counts, rates and pitch-level distributions.

Every measure is a grouped aggregate with map-side partial aggregation, so a
pitcher who throws a third of all pitches costs one partial row per task,
not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import dated_plate_appearance, plate_appearance, rounded_ratio
from pitchframe.operators.versions import CURRENT_PITCHES_CTE as _CUR
from pitchframe.operators.players import lookup_player_sql
from pitchframe.session import shuffle_partitions

PAIR = ["pitcher", "batter"]
TOP_K = 10


def pitch_outcome_counts(current: DataFrame,
                         keys: tuple[str, ...] = ("pitcher", "game_date", "pitch_type", "description")
                         ) -> DataFrame:
    """Pitches per group of ``keys``; pitches with a NULL key are left out."""
    keys = list(keys)
    return (current.dropna(subset=keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("pitches")))


# Groupings of pitch results that reports ask for, from all of a pitcher's pitches to
# those of one day, type and result.
OUTCOME_LEVELS = [["pitcher"], ["pitcher", "pitch_type"], ["pitcher", "description"], ["pitcher", "pitch_type", "description"],
                  ["pitcher", "game_date"], ["pitcher", "game_date", "pitch_type"],
                  ["pitcher", "game_date", "pitch_type", "description"]]


def pitch_outcome_levels(current: DataFrame, levels: list[list[str]] = OUTCOME_LEVELS) -> DataFrame:
    """Pitches at several levels of detail at once: ``level`` names the columns of a
    group, the others are null. Pitches with a null in any of them are left out, so
    each level has the same total.

    The finest groups are counted first, within each game and then over all games, and
    the levels added up from them. The number of partitions of these groups is given:
    merged by their compressed bytes, a task would hold millions of groups."""
    names = list(dict.fromkeys(name for level in levels for name in level))
    by_game = current.dropna(subset=names).groupBy(*dict.fromkeys(["game_pk", *names])).agg(F.count(F.lit(1)).alias("n"))
    finest = (by_game.repartition(shuffle_partitions(current.sparkSession), *names)
              .groupBy(*names).agg(F.sum("n").alias("n")))
    rows = F.explode(F.array(*[F.struct(F.lit(", ".join(level)).alias("level"), *[
        (F.col(n) if n in level else F.lit(None).cast(current.schema[n].dataType)).alias(n) for n in names])
        for level in levels])).alias("g")
    return finest.select(rows, "n").groupBy("g.level", *[f"g.{n}" for n in names]).agg(F.sum("n").alias("pitches"))


def matchup_pitch_counts(current: DataFrame) -> DataFrame:
    """Pitches thrown in every pitcher-batter matchup."""
    return current.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("pitches"))


def matchup_plate_appearances(current: DataFrame, per_game: bool = False) -> DataFrame:
    """Plate appearances per matchup: distinct (game_date, at_bat_number),
    or (game_pk, at_bat_number) with ``per_game``, with or without a
    recorded result."""
    key = plate_appearance() if per_game else dated_plate_appearance()
    return current.groupBy(*PAIR).agg(F.count_distinct(key).alias("pa"))


def matchup_event_counts(current: DataFrame, count_col: str = "count") -> DataFrame:
    """Pitches per matchup and non-null result code."""
    return (current.where(F.col("events").isNotNull())
            .groupBy(*PAIR, "events").agg(F.count(F.lit(1)).alias(count_col)))


def matchup_results(current: DataFrame) -> DataFrame:
    """Per matchup: ``pa``, its plate appearances as in
    :func:`matchup_plate_appearances`, and ``results``, the result codes of all
    of them. Two players meet a bounded number of times, so the list is short."""
    appearances = (current.groupBy(*PAIR, "game_date", "at_bat_number")
                   .agg(F.collect_list("events").alias("results")))
    return appearances.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("pa"),
                                          F.flatten(F.collect_list("results")).alias("results"))


def matchup_event_shares(current: DataFrame) -> DataFrame:
    """Each result's count, the matchup's PAs and the result's share of them."""
    return (matchup_results(current).select(*PAIR, F.col("pa").alias("Total_ABs"), F.explode("results").alias("events"))
            .groupBy(*PAIR, "events", "Total_ABs").agg(F.count(F.lit(1)).alias("Count"))
            .select(*PAIR, "events", "Count", "Total_ABs", (F.col("Count") / F.col("Total_ABs")).alias("Pct")))


def pitcher_strikeout_rates(current: DataFrame) -> DataFrame:
    """Per pitcher: strikeouts over true PAs and over the event-weighted
    denominator (a matchup's PAs counted once per distinct result it had),
    both rounded half to even on the exact ratio."""
    out = matchup_results(current).groupBy("pitcher").agg(
        F.sum("pa").alias("pa"),
        F.sum(F.size(F.filter("results", lambda r: r == "strikeout"))).alias("strikeouts"),
        F.sum(F.col("pa") * F.size(F.array_distinct("results"))).alias("weighted_pa"))
    return out.select("pitcher", "pa", "strikeouts", "weighted_pa",
                      rounded_ratio(F.col("strikeouts"), F.col("pa")).alias("k_rate"),
                      rounded_ratio(F.col("strikeouts"), F.col("weighted_pa"))
                      .alias("k_rate_event_weighted"))


def top_matchups_by_pitches(current: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per pitcher, the ``k`` batters he threw the most pitches to (ties: lower
    batter ID first). The rank filter becomes a per-partition group limit
    before the shuffle, so a pitcher who faced every batter ships at most
    ``k`` rows per task."""
    counts = matchup_pitch_counts(current)
    w = Window.partitionBy("pitcher").orderBy(F.col("pitches").desc(), F.col("batter").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("pitcher", "rank", "batter", "pitches"))


def pfx_z_histogram(current: DataFrame) -> DataFrame:
    """Frequency of each non-null vertical-movement value, ascending. Grouping
    normalises -0.0 to 0.0, so they are one value."""
    return (current.where(F.col("pfx_z").isNotNull())
            .groupBy("pfx_z").agg(F.count(F.lit(1)).alias("count"))
            .orderBy("pfx_z"))


def event_codes(pitches: DataFrame) -> DataFrame:
    """The distinct result codes, NULL included."""
    return pitches.select("events").distinct()


def split_values() -> list:
    """(split name, value as text) pairs of a pitch; a NULL value drops the row."""
    return [
        ("batter", F.col("batter").cast("string")),
        ("batter_side", F.col("stand")),
        ("stadium", F.col("home_team")),
        ("month", F.month("game_date").cast("string")),
        ("inning", F.col("inning").cast("string")),
        ("game", F.col("game_pk").cast("string")),
        ("pitch_type", F.col("pitch_type")),
    ]


def pitch_description_splits(current: DataFrame) -> DataFrame:
    """Per pitcher, pitch results split seven ways (batter, batter side, park,
    month, inning, game, pitch type). Each pitch fans out to at most seven
    rows, then one partial aggregate."""
    splits = F.array(*[F.struct(F.lit(name).alias("split"), value.alias("split_value"))
                       for name, value in split_values()])
    return (current.where(F.col("description").isNotNull())
            .select("pitcher", "description", F.explode(splits).alias("s"))
            .select("pitcher", "s.split", "s.split_value", "description")
            .where(F.col("split_value").isNotNull())
            .groupBy("pitcher", "split", "split_value", "description")
            .agg(F.count(F.lit(1)).alias("pitches")))


PITCH_OUTCOME_LEVELS_SQL = f"""
WITH {_CUR}, c AS (SELECT * FROM cur WHERE pitch_type IS NOT NULL AND description IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{', '.join(level)}' AS level, " + ", ".join(
        n if n in level else f"NULL AS {n}" for n in OUTCOME_LEVELS[-1]) + ", count(*) AS pitches FROM c GROUP BY ALL"
    for level in reversed(OUTCOME_LEVELS))


# Reference SQL (DuckDB).
def _half_even_sql(num: str, den: str, places: int = 3) -> str:
    s = 10 ** places
    q = f"(({num}) * {s} // ({den}))"
    r2 = f"(2 * ((({num}) * {s}) % ({den})))"
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CASE WHEN {r2} > ({den}) "
            f"OR ({r2} = ({den}) AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END AS DOUBLE) / {s} END")


_PAIR_PA = ("count(DISTINCT CAST(game_date AS VARCHAR) || '#' || CAST(at_bat_number AS VARCHAR))")

PITCH_OUTCOME_COUNTS_SQL = f"""
WITH {_CUR}
SELECT pitcher, game_date, pitch_type, description, count(*) AS pitches FROM cur
WHERE pitcher IS NOT NULL AND game_date IS NOT NULL AND pitch_type IS NOT NULL AND description IS NOT NULL
GROUP BY pitcher, game_date, pitch_type, description
"""

MATCHUP_PITCH_COUNTS_SQL = f"WITH {_CUR} SELECT pitcher, batter, count(*) AS pitches FROM cur GROUP BY pitcher, batter"

MATCHUP_PLATE_APPEARANCES_SQL = (f"WITH {_CUR} SELECT pitcher, batter, {_PAIR_PA} AS pa "
                                 "FROM cur GROUP BY pitcher, batter")

MATCHUP_EVENT_COUNTS_SQL = f"""
WITH {_CUR}
SELECT pitcher, batter, events, count(*) AS count FROM cur WHERE events IS NOT NULL
GROUP BY pitcher, batter, events
"""

MATCHUP_EVENT_SHARES_SQL = f"""
WITH {_CUR},
c AS (SELECT pitcher, batter, events, count(*) AS Count FROM cur WHERE events IS NOT NULL
      GROUP BY pitcher, batter, events),
p AS (SELECT pitcher, batter, {_PAIR_PA} AS Total_ABs FROM cur GROUP BY pitcher, batter)
SELECT c.pitcher, c.batter, c.events, c.Count, p.Total_ABs, c.Count / p.Total_ABs AS Pct
FROM c JOIN p USING (pitcher, batter)
"""

PITCHER_STRIKEOUT_RATES_SQL = f"""
WITH {_CUR},
p AS (SELECT pitcher, batter, {_PAIR_PA} AS pa FROM cur GROUP BY pitcher, batter),
e AS (SELECT DISTINCT pitcher, batter, events FROM cur WHERE events IS NOT NULL),
k AS (SELECT pitcher, count(*) FILTER (WHERE events = 'strikeout') AS strikeouts FROM cur GROUP BY pitcher),
t AS (SELECT pitcher, CAST(sum(pa) AS BIGINT) AS pa FROM p GROUP BY pitcher),
w AS (SELECT e.pitcher, CAST(sum(p.pa) AS BIGINT) AS weighted_pa FROM e JOIN p USING (pitcher, batter)
      GROUP BY e.pitcher),
j AS (SELECT k.pitcher, coalesce(t.pa, 0) AS pa, k.strikeouts, coalesce(w.weighted_pa, 0) AS weighted_pa
      FROM k LEFT JOIN t USING (pitcher) LEFT JOIN w USING (pitcher))
SELECT pitcher, pa, strikeouts, weighted_pa,
       {_half_even_sql('strikeouts', 'pa')} AS k_rate,
       {_half_even_sql('strikeouts', 'weighted_pa')} AS k_rate_event_weighted
FROM j
"""

TOP_MATCHUPS_BY_PITCHES_SQL = f"""
WITH {_CUR},
c AS (SELECT pitcher, batter, count(*) AS pitches FROM cur GROUP BY pitcher, batter),
r AS (SELECT pitcher, CAST(row_number() OVER (PARTITION BY pitcher ORDER BY pitches DESC, batter)
             AS INTEGER) AS rank, batter, pitches FROM c)
SELECT * FROM r WHERE rank <= {TOP_K}
"""

PFX_Z_HISTOGRAM_SQL = f"""
WITH {_CUR}
SELECT pfx_z + 0.0 AS pfx_z, count(*) AS count FROM cur WHERE pfx_z IS NOT NULL
GROUP BY pfx_z + 0.0 ORDER BY 1
"""

EVENT_CODES_SQL = "SELECT DISTINCT events FROM pitches"

PITCH_DESCRIPTION_SPLITS_SQL = f"""
WITH {_CUR},
d AS (SELECT * FROM cur WHERE description IS NOT NULL),
s AS (SELECT pitcher, 'batter' AS split, CAST(batter AS VARCHAR) AS split_value, description FROM d
      UNION ALL SELECT pitcher, 'batter_side', stand, description FROM d
      UNION ALL SELECT pitcher, 'stadium', home_team, description FROM d
      UNION ALL SELECT pitcher, 'month', CAST(month(game_date) AS VARCHAR), description FROM d
      UNION ALL SELECT pitcher, 'inning', CAST(inning AS VARCHAR), description FROM d
      UNION ALL SELECT pitcher, 'game', CAST(game_pk AS VARCHAR), description FROM d
      UNION ALL SELECT pitcher, 'pitch_type', pitch_type, description FROM d)
SELECT pitcher, split, split_value, description, count(*) AS pitches FROM s
WHERE split_value IS NOT NULL GROUP BY pitcher, split, split_value, description
"""


def pitcher_matchup_report_sql(name_last: str, name_first: str) -> str:
    """Reference SQL for the matchup report of the pitchers with this name."""
    return f"""
WITH {_CUR},
ids AS (SELECT DISTINCT key_mlbam AS pitcher
        FROM ({lookup_player_sql(name_last, name_first)})
        WHERE key_mlbam IS NOT NULL AND key_mlbam <> -1),
mine AS (SELECT * FROM cur WHERE pitcher IN (SELECT pitcher FROM ids)),
c AS (SELECT pitcher, batter, events, count(*) AS Count FROM mine WHERE events IS NOT NULL
      GROUP BY pitcher, batter, events),
p AS (SELECT pitcher, batter, {_PAIR_PA} AS Total_ABs FROM mine GROUP BY pitcher, batter)
SELECT c.pitcher, c.batter, c.events, c.Count, p.Total_ABs, c.Count / p.Total_ABs AS Pct
FROM c JOIN p USING (pitcher, batter)
"""
