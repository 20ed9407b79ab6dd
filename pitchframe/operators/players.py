"""Player identity: cleaning the ID register, name lookups, the crosswalk to
batting stints, and clustering entries that describe one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.columns import fold, register_full_name
from pitchframe.operators.components import connected_components
from pitchframe.session import materialize

UNKNOWN_ID = -1


def valid_mlbam() -> F.Column:
    return F.col("key_mlbam").isNotNull() & (F.col("key_mlbam") != UNKNOWN_ID)


def clean_register(register: DataFrame) -> DataFrame:
    """Entries keyable by MLB ID: ``key_mlbam`` neither NULL nor -1 and
    ``key_fangraphs`` not -1. A NULL ``key_fangraphs`` is kept (null-safe
    comparison); rows are not deduplicated."""
    return register.where(valid_mlbam() & ~F.col("key_fangraphs").eqNullSafe(UNKNOWN_ID))


def lookup_player(register: DataFrame, name_last: str, name_first: str) -> DataFrame:
    """Every entry whose trimmed, case-folded names equal the parameters;
    namesakes all come back. Accents and inner spaces matter."""
    return register.where((fold(F.col("name_last")) == fold(F.lit(name_last)))
                          & (fold(F.col("name_first")) == fold(F.lit(name_first))))


def split_full_name(full_name: F.Column) -> tuple[F.Column, F.Column]:
    """(given name, surname) of 'Given Surname' split on single spaces: token 0
    and token 1; later tokens are ignored and a missing token is NULL."""
    parts = F.split(full_name, " ")
    return F.get(parts, 0), F.get(parts, 1)


def resolve_names(register: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Resolve full names to register entries.

    ``names`` has a ``full_name`` column; by default every distinct
    'name_first name_last' of the register itself. Each name's tokens are
    matched case-insensitively against trimmed register names; one row per
    (full_name, key_person), namesakes included.
    """
    if names is None:
        names = (register.where(F.col("name_first").isNotNull() & F.col("name_last").isNotNull())
                 .select(register_full_name().alias("full_name")))
    given, surname = split_full_name(F.col("full_name"))
    wanted = (names.select("full_name").distinct()
              .select("full_name", fold(given).alias("_first"), fold(surname).alias("_last"))
              .where(F.col("_first").isNotNull() & F.col("_last").isNotNull()))
    entries = register.select("key_person", "key_mlbam",
                              fold(F.col("name_first")).alias("_first"),
                              fold(F.col("name_last")).alias("_last"))
    return (wanted.join(entries, ["_first", "_last"])
            .select("full_name", "key_person", "key_mlbam")
            .distinct())


def crosswalk_ids(stints: DataFrame, register: DataFrame) -> DataFrame:
    """Batting stints mapped to MLB IDs through ``playerID = key_bbref``."""
    reg = (register.where(valid_mlbam() & F.col("key_bbref").isNotNull())
           .select(F.col("key_bbref").alias("playerID"), "key_mlbam"))
    return (stints.select("playerID", "yearID", "stint", "teamID")
            .join(reg, "playerID")
            .select("playerID", "yearID", "stint", "teamID", "key_mlbam")
            .distinct())


def season_team_stints(stints: DataFrame, pitches: DataFrame) -> DataFrame:
    """Distinct (playerID, yearID, teamID) of the seasons present in the pitch
    data. The season list is a handful of years, so the semi join broadcasts
    a side whose size is bounded by the calendar."""
    seasons = pitches.select(F.year("game_date").alias("yearID")).distinct()
    return (stints.join(F.broadcast(seasons), "yearID", "left_semi")
            .select("playerID", "yearID", "teamID").distinct())


def multi_stint_batters(stints: DataFrame) -> DataFrame:
    """Players with two or more distinct teams in a season, teams sorted in
    byte order. Summing a team-joined table over such players double counts."""
    return (stints.groupBy("playerID", "yearID")
            .agg(F.count_distinct("teamID").alias("n_teams"),
                 F.array_sort(F.collect_set("teamID")).alias("teams"))
            .where(F.col("n_teams") >= 2))


def identity_links(register: DataFrame) -> DataFrame:
    """(key_person, token) for every usable ID of an entry; two entries are
    linked when they share a token."""
    ids = F.array(
        F.when(valid_mlbam(), F.concat(F.lit("m:"), F.col("key_mlbam").cast("string"))),
        F.when(F.col("key_fangraphs").isNotNull() & (F.col("key_fangraphs") != UNKNOWN_ID),
               F.concat(F.lit("f:"), F.col("key_fangraphs").cast("string"))),
        F.when(F.col("key_bbref").isNotNull(), F.concat(F.lit("b:"), F.col("key_bbref"))),
        F.when(F.col("key_retro").isNotNull(), F.concat(F.lit("r:"), F.col("key_retro"))),
    )
    return (register.select("key_person", F.explode(ids).alias("token"))
            .where(F.col("token").isNotNull()).distinct())


def player_identity_clusters(register: DataFrame) -> DataFrame:
    """Connected components of the shared-ID relation: ``key_person``, the least
    one of its cluster and the cluster's size.

    The least entry of each token stands for it: every other entry with the
    token is linked to that one, so a token that very many entries share costs
    an aggregate and a join.
    """
    tokens = materialize(identity_links(register))
    least = tokens.groupBy("token").agg(F.min("key_person").alias("least"))
    components = connected_components(tokens.join(least, "token").select("key_person", "least"))
    labels = (register.select("key_person").join(components.withColumnRenamed("node", "key_person"), "key_person", "left")
              .select("key_person", F.coalesce("component", "key_person").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("key_person", "cluster_id", "cluster_size")


def register_names(register: DataFrame) -> DataFrame:
    """One display name per MLB ID: the entry with the least ``key_person``.

    Returns ``key_mlbam, Name, IDfg`` (IDfg NULL when -1)."""
    best = (register.where(F.col("key_mlbam").isNotNull())
            .groupBy("key_mlbam")
            .agg(F.min_by(F.struct(register_full_name().alias("Name"),
                                   F.col("key_fangraphs")), F.col("key_person")).alias("e")))
    return best.select("key_mlbam", F.col("e.Name").alias("Name"),
                       F.when(F.col("e.key_fangraphs") == UNKNOWN_ID, F.lit(None).cast("long"))
                       .otherwise(F.col("e.key_fangraphs")).alias("IDfg"))



# Reference SQL (DuckDB).
CLEAN_REGISTER_SQL = """
SELECT * FROM player_register
WHERE key_mlbam IS NOT NULL AND key_mlbam <> -1 AND key_fangraphs IS DISTINCT FROM -1
"""


def lookup_player_sql(name_last: str, name_first: str) -> str:
    def q(v: str) -> str:
        return "'" + v.replace("'", "''") + "'"
    return (f"SELECT * FROM player_register WHERE lower(trim(name_last)) = lower(trim({q(name_last)})) "
            f"AND lower(trim(name_first)) = lower(trim({q(name_first)}))")


RESOLVE_NAMES_SQL = """
WITH n AS (SELECT DISTINCT trim(name_first) || ' ' || trim(name_last) AS full_name
           FROM player_register WHERE name_first IS NOT NULL AND name_last IS NOT NULL),
t AS (SELECT full_name, lower(trim(string_split(full_name, ' ')[1])) AS f,
             lower(trim(string_split(full_name, ' ')[2])) AS l FROM n)
SELECT DISTINCT t.full_name, r.key_person, r.key_mlbam
FROM t JOIN player_register r ON lower(trim(r.name_first)) = t.f AND lower(trim(r.name_last)) = t.l
"""

CROSSWALK_IDS_SQL = """
SELECT DISTINCT s.playerID, s.yearID, s.stint, s.teamID, r.key_mlbam
FROM batting_stints s JOIN player_register r ON s.playerID = r.key_bbref
WHERE r.key_mlbam IS NOT NULL AND r.key_mlbam <> -1
"""

SEASON_TEAM_STINTS_SQL = """
SELECT DISTINCT playerID, yearID, teamID FROM batting_stints
WHERE yearID IN (SELECT DISTINCT year(game_date) FROM pitches)
"""

MULTI_STINT_BATTERS_SQL = """
SELECT playerID, yearID, count(DISTINCT teamID) AS n_teams, list_sort(list_distinct(list(teamID))) AS teams
FROM batting_stints GROUP BY playerID, yearID HAVING count(DISTINCT teamID) >= 2
"""

# Transitive closure over shared IDs; fine for the small test tables only.
PLAYER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT key_person, 'm:' || CAST(key_mlbam AS VARCHAR) AS token FROM player_register
    WHERE key_mlbam IS NOT NULL AND key_mlbam <> -1
  UNION SELECT key_person, 'f:' || CAST(key_fangraphs AS VARCHAR) FROM player_register
    WHERE key_fangraphs IS NOT NULL AND key_fangraphs <> -1
  UNION SELECT key_person, 'b:' || key_bbref FROM player_register WHERE key_bbref IS NOT NULL
  UNION SELECT key_person, 'r:' || key_retro FROM player_register WHERE key_retro IS NOT NULL),
edges AS (SELECT DISTINCT a.key_person AS src, b.key_person AS dst FROM links a JOIN links b USING (token)),
reach(src, dst) AS (
  SELECT key_person, key_person FROM player_register
  UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst)
SELECT src AS key_person, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src
"""

LOAD_PLAYER_REGISTER_SQL = """
SELECT key_mlbam, key_retro, key_bbref, key_fangraphs, name_last, name_first,
       mlb_played_first, mlb_played_last
FROM (SELECT *, row_number() OVER (PARTITION BY key_mlbam ORDER BY key_person) AS rn
      FROM player_register
      WHERE key_mlbam IS NOT NULL AND key_mlbam <> -1 AND key_fangraphs IS DISTINCT FROM -1)
WHERE rn = 1
"""


def register_match_name() -> F.Column:
    """'given surname' without case and outer white space; inner spaces, accents and
    apostrophes stay. Null if either part is."""
    def part(column: str) -> F.Column:
        return F.lower(F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.concat(part("name_first"), F.lit(" "), part("name_last"))


def _with_shorter(names: DataFrame, name: str) -> DataFrame:
    """Every name with itself and all that it becomes without one character."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return names.withColumn("_shorter", F.explode(F.array_distinct(F.concat(F.array(name), F.when(
        F.length(name) > 0, shorter).otherwise(F.array().cast("array<string>"))))))


def match_misspelled(typed: DataFrame, register: DataFrame) -> DataFrame:
    """Register entries whose name equals a ``typed_name`` or is one typing error
    away: a character added, left out or replaced, or two neighbours swapped.

    Any two such names become equal when each loses at most one character, so
    candidates come from an equi-join on the shortened names; the distance is
    then checked. Each distinct name is compared once, namesakes join at the end."""
    entries = materialize(register.select("key_person", "key_mlbam", register_match_name().alias("name"))
                          .where(F.col("name").isNotNull()))
    typed = _with_shorter(typed.select("typed_name").where(F.col("typed_name").isNotNull()).distinct(), "typed_name")
    pairs = (typed.join(_with_shorter(entries.select("name").distinct(), "name"), "_shorter")
             .select("typed_name", "name").distinct())
    swapped = F.exists(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.lit(1)), F.substring("name", i, F.lit(1)),
        F.substring("name", i + 2, F.length("name"))) == F.col("typed_name"))
    errors = (F.when(F.col("typed_name") == F.col("name"), 0)
              .when((F.levenshtein("typed_name", "name") == 1) | ((F.length("name") > 1) & swapped), 1))
    near = pairs.withColumn("errors", errors).where(F.col("errors").isNotNull())
    return near.join(entries, "name").select("typed_name", "key_person", "name", "key_mlbam", "errors")
