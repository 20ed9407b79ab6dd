"""Betting lines: normalising the weekly odds exports and matching their
home-team rows to games, then comparing final totals with the closing line."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchframe.functions.columns import fielding_side, season_of
from pitchframe.operators.games import game_results, team_opponents
from pitchframe.operators.trailing import _form_ctes
from pitchframe.operators.versions import CURRENT_PITCHES_CTE as _CUR

_FORM = _form_ctes()

# The two header layouts of the exports: the older files spell the total-runs
# lines OpenTotal/CloseTotal, the newer ones OpenOU/CloseOU.
TOTAL_LAYOUT = ("OpenTotal", "CloseTotal")


def normalize_odds_headers(df: DataFrame) -> DataFrame:
    """Rename the OpenTotal/CloseTotal layout to OpenOU/CloseOU; a frame that
    already uses the OU spelling is returned as is."""
    if "OpenTotal" in df.columns and "OpenOU" not in df.columns:
        return df.withColumnsRenamed({"OpenTotal": "OpenOU", "CloseTotal": "CloseOU"})
    return df


def line_date() -> F.Column:
    """Game date from the export's season and its MMDD ``Date``."""
    return F.make_date(F.col("season"), (F.col("Date") / 100).cast("int"), F.col("Date") % 100)


def clean_team() -> F.Column:
    return F.upper(F.trim(F.col("Team")))


def home_lines(lines: DataFrame) -> DataFrame:
    """Home rows of the exports, exact repeats once, with normalised team,
    date and both total lines (the row's own layout)."""
    return (lines.where(F.col("VH") == "H").dropDuplicates()
            .select(line_date().alias("game_date"), clean_team().alias("home_team"), "Rot",
                    F.coalesce("OpenTotal", "OpenOU").alias("open_ou"),
                    F.coalesce("CloseTotal", "CloseOU").alias("close_ou")))


def match_lines(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Attach ``open_ou`` and ``close_ou`` to ``games`` (game_pk, game_date,
    home_team, ...). A game matches the line row with its date and home team;
    games sharing both (doubleheaders) pair up in game_pk order with rows in
    Rot order. Both windows partition by one team-day, a few rows at most.
    Unmatched games keep NULL lines."""
    day_team = ["game_date", "home_team"]
    g = games.withColumn("_n", F.row_number().over(Window.partitionBy(*day_team).orderBy("game_pk")))
    h = home_lines(lines)
    h = (h.withColumn("_n", F.row_number().over(Window.partitionBy(*day_team).orderBy("Rot")))
         .select(*day_team, "_n", "open_ou", "close_ou"))
    return g.join(h, [*day_team, "_n"], "left").select(*games.columns, "open_ou", "close_ou")


def game_totals_vs_line(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Each game's total runs against its closing over/under line."""
    results = game_results(current).select("game_pk", "game_date", "home_team", "total_runs")
    matched = match_lines(results, lines)
    outcome = (F.when(F.col("close_ou").isNull(), F.lit(None).cast("string"))
               .when(F.col("total_runs") > F.col("close_ou"), F.lit("over"))
               .when(F.col("total_runs") < F.col("close_ou"), F.lit("under"))
               .otherwise(F.lit("push")))
    return matched.select("game_pk", "game_date", "home_team", "total_runs", "open_ou",
                          "close_ou", outcome.alias("result"))


def game_features_with_lines(features: DataFrame, lines: DataFrame) -> DataFrame:
    return match_lines(features, lines)


def over_under_rates(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Per season and home team: games with a result, overs, unders, pushes
    and ``overs / (overs + unders)``."""
    totals = game_totals_vs_line(current, lines).where(F.col("result").isNotNull())
    agg = (totals.groupBy(season_of("game_date").alias("season"), "home_team")
           .agg(F.count(F.lit(1)).alias("games"),
                F.sum(F.when(F.col("result") == "over", 1).otherwise(0)).cast("long").alias("overs"),
                F.sum(F.when(F.col("result") == "under", 1).otherwise(0)).cast("long").alias("unders"),
                F.sum(F.when(F.col("result") == "push", 1).otherwise(0)).cast("long").alias("pushes")))
    decided = F.col("overs") + F.col("unders")
    return agg.withColumn("over_rate", F.when(decided == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("overs") / decided))


def ingest_odds(lines: DataFrame) -> DataFrame:
    """One typed betting-line table across seasons and header layouts.

    Each layout is taken on its own: rows filling the OU pair, and rows of
    the OpenTotal/CloseTotal layout renamed to the OU spelling; the two are
    unioned by name. Per line, the OU value wins and the Total value fills
    in. Exact repeats are kept once per (season, Date, Rot).
    """
    common = ["season", "source_file", "Date", "Rot", "VH", "Team", "Pitcher", "Open", "Close"]
    uses_ou = F.col("OpenOU").isNotNull() | F.col("CloseOU").isNotNull()
    ou_rows = lines.where(uses_ou).select(
        *common, F.coalesce("OpenOU", "OpenTotal").alias("OpenOU"),
        F.coalesce("CloseOU", "CloseTotal").alias("CloseOU"))
    total_rows = normalize_odds_headers(lines.where(~uses_ou).select(*common, *TOTAL_LAYOUT))
    return (ou_rows.unionByName(total_rows)
            .dropDuplicates(["season", "Date", "Rot"])
            .select("season", line_date().alias("game_date"), "Rot", "VH",
                    clean_team().alias("Team"), "Pitcher", "Open", "Close", "OpenOU", "CloseOU"))


EXPORT_TYPES = {"Date": "int", "Rot": "int", "VH": "string", "Team": "string", "Pitcher": "string", "Open": "int",
                "Close": "int", "OpenTotal": "double", "CloseTotal": "double", "OpenOU": "double", "CloseOU": "double"}


def read_odds_exports(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated odds exports of either header layout, as landed lines.

    Files are read layout by layout, under the columns their header line names,
    in its order. The season is the first four-digit number of the file's name.
    There are a few files a season, so their headers reach the driver.
    """
    text = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                        F.monotonically_increasing_id().alias("at"))
    headers: dict[str, list[str]] = {}
    for file, header in text.groupBy("file").agg(F.min_by("value", "at")).collect():
        headers.setdefault(header, []).append(unquote(file))
    found = spark.createDataFrame([], "season int, source_file string, " + ", ".join(map(" ".join, EXPORT_TYPES.items())))
    for header, files in headers.items():
        names = [name.strip(' "\ufeff') for name in header.split(",")]
        # Spark gives file names as in a URL; a plus sign is itself there.
        file = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
        rows = (spark.read.schema(", ".join(f"`{n}` {EXPORT_TYPES.get(n, 'string')}" for n in names))
                .csv(files, header=True, multiLine=True, escape='"', emptyValue="")
                .select(F.regexp_extract(file, r"(\d{4})", 1).cast("int").alias("season"), file.alias("source_file"),
                        *[n for n in names if n in EXPORT_TYPES])
                .withColumn("Pitcher", F.nullif("Pitcher", F.lit(""))))
        found = found.unionByName(rows, allowMissingColumns=True)
    return found


def listed_name(pitcher: F.Column) -> tuple[F.Column, F.Column]:
    """Surname and hand of a listed starter 'NAME-HAND', split at the last
    hyphen; null without a name."""
    pattern = r"(?s)^(.+)-([^-]*)$"
    name = F.regexp_extract(pitcher, pattern, 1)
    return F.nullif(name, F.lit("")), F.regexp_extract(pitcher, pattern, 2)


def team_starts(current: DataFrame) -> DataFrame:
    """Every game of every team: ``game_pk, game_date, Team, side`` and its starter
    as ``pitcher``, ``_surname`` (upper case, no white space) and ``_throws``, as the
    game's first pitch has them; null without a first inning."""
    first = (current.where((F.col("inning") == 1) & fielding_side().isNotNull())
             .groupBy("game_pk", fielding_side().alias("side"))
             .agg(F.min_by(F.struct("player_name", "p_throws", "pitcher"), F.struct("at_bat_number", "pitch_number"))
                  .alias("p")))
    return team_opponents(current).join(first, ["game_pk", "side"], "left").select(
        "game_pk", "game_date", F.col("team").alias("Team"), "side", "p.pitcher",
        F.upper(F.regexp_replace(F.substring_index("p.player_name", ",", 1), r"[\s\p{Z}]+", "")).alias("_surname"),
        F.col("p.p_throws").alias("_throws"))


def line_game_keys(lines: DataFrame, current: DataFrame) -> DataFrame:
    """The game of every betting-line row: the only one of its team on its day,
    or of several the only one that the listed starter fits."""
    name, hand = listed_name(F.col("Pitcher"))
    rows = lines.dropDuplicates(["season", "Date", "Rot"]).select(
        "season", line_date().alias("game_date"), "Rot", "VH", clean_team().alias("Team"), name.alias("_name"),
        hand.alias("_hand"))
    sides = team_starts(current).withColumn("VH", F.when(F.col("side") == "home", "H").otherwise("V")).drop("side", "pitcher")
    fits = F.startswith("_surname", "_name") & (F.col("_hand") == F.col("_throws"))
    found = (rows.join(sides, ["game_date", "Team", "VH"], "left").withColumn("_fits", fits)
             .groupBy("season", "game_date", "Rot", "VH", "Team")
             .agg(F.count("game_pk").alias("candidates"), F.max("game_pk").alias("_any"), F.max("_fits").alias("_fits"),
                  F.count_if("_fits").alias("_fitting"), F.max(F.when(F.col("_fits"), F.col("game_pk"))).alias("_listed")))
    game = F.when(F.col("candidates") == 1, F.col("_any")).when(F.col("_fitting") == 1, F.col("_listed"))
    return found.select("season", "game_date", "Rot", "VH", "Team", "candidates", game.alias("game_pk"),
                        F.when(game.isNotNull(), F.col("_fits")).alias("as_listed"))


# Reference SQL (DuckDB).
_HOME_LINES = """hl AS (SELECT make_date(season, Date // 100, Date % 100) AS game_date,
                   upper(trim(Team)) AS home_team, Rot,
                   coalesce(OpenTotal, OpenOU) AS open_ou, coalesce(CloseTotal, CloseOU) AS close_ou
            FROM (SELECT DISTINCT * FROM betting_lines WHERE VH = 'H')),
hn AS (SELECT *, row_number() OVER (PARTITION BY game_date, home_team ORDER BY Rot) AS n FROM hl)"""

_TOTALS = f"""r AS (SELECT game_pk, game_date, home_team, CAST(max(post_home_score) + max(post_away_score)
                  AS INTEGER) AS total_runs FROM cur GROUP BY ALL),
rn AS (SELECT *, row_number() OVER (PARTITION BY game_date, home_team ORDER BY game_pk) AS n FROM r),
gt AS (SELECT rn.game_pk, rn.game_date, rn.home_team, rn.total_runs, hn.open_ou, hn.close_ou,
              CASE WHEN hn.close_ou IS NULL THEN NULL WHEN rn.total_runs > hn.close_ou THEN 'over'
                   WHEN rn.total_runs < hn.close_ou THEN 'under' ELSE 'push' END AS result
       FROM rn LEFT JOIN hn USING (game_date, home_team, n))"""

GAME_TOTALS_VS_LINE_SQL = f"WITH {_CUR}, {_HOME_LINES}, {_TOTALS} SELECT * FROM gt"

OVER_UNDER_RATES_SQL = f"""
WITH {_CUR}, {_HOME_LINES}, {_TOTALS},
a AS (SELECT year(game_date) AS season, home_team, count(*) AS games,
             count(*) FILTER (WHERE result = 'over') AS overs,
             count(*) FILTER (WHERE result = 'under') AS unders,
             count(*) FILTER (WHERE result = 'push') AS pushes
      FROM gt WHERE result IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN overs + unders = 0 THEN NULL ELSE overs / (overs + unders) END AS over_rate FROM a
"""

GAME_FEATURES_WITH_LINES_SQL = f"""
WITH {_FORM}, {_HOME_LINES},
gn AS (SELECT *, row_number() OVER (PARTITION BY game_date, home_team ORDER BY game_pk) AS n FROM gf)
SELECT gn.* EXCLUDE (n), hn.open_ou, hn.close_ou FROM gn LEFT JOIN hn USING (game_date, home_team, n)
"""

INGEST_ODDS_SQL = """
SELECT season, make_date(season, Date // 100, Date % 100) AS game_date, Rot, VH,
       upper(trim(Team)) AS Team, Pitcher, Open, Close,
       coalesce(OpenOU, OpenTotal) AS OpenOU, coalesce(CloseOU, CloseTotal) AS CloseOU
FROM (SELECT *, row_number() OVER (PARTITION BY season, Date, Rot) AS rn
      FROM (SELECT DISTINCT * FROM betting_lines))
WHERE rn = 1
"""

LINE_GAME_KEYS_SQL = f"""
WITH {_CUR},
l AS (SELECT DISTINCT ON (season, Date, Rot) season, make_date(season, Date // 100, Date % 100) AS game_date, Rot, VH,
             upper(trim(Team)) AS Team, nullif(regexp_extract(Pitcher, '^(.+)-([^-]*)$', 1), '') AS n,
             regexp_extract(Pitcher, '^(.+)-([^-]*)$', 2) AS h FROM betting_lines),
f AS (SELECT game_pk, CASE inning_topbot WHEN 'Top' THEN 'H' ELSE 'V' END AS VH,
             arg_min(player_name, at_bat_number * 1000 + pitch_number) AS p,
             arg_min(p_throws, at_bat_number * 1000 + pitch_number) AS t
      FROM cur WHERE inning = 1 AND inning_topbot IN ('Top', 'Bot') GROUP BY ALL),
g AS (SELECT DISTINCT game_pk, game_date, 'H' AS VH, home_team AS Team FROM cur
      UNION SELECT DISTINCT game_pk, game_date, 'V', away_team FROM cur),
j AS (SELECT l.*, g.game_pk, starts_with(upper(replace(split_part(f.p, ',', 1), ' ', '')), l.n) AND f.t = l.h AS fits
      FROM l LEFT JOIN g USING (game_date, VH, Team) LEFT JOIN f ON f.game_pk = g.game_pk AND f.VH = g.VH),
a AS (SELECT season, game_date, Rot, VH, Team, count(game_pk) AS candidates, max(game_pk) AS only_game,
             count(*) FILTER (WHERE fits) AS k, max(game_pk) FILTER (WHERE fits) AS listed, bool_or(fits) AS fits
      FROM j GROUP BY ALL),
r AS (SELECT *, CASE WHEN candidates = 1 THEN only_game WHEN k = 1 THEN listed END AS game_pk FROM a)
SELECT season, game_date, Rot, VH, Team, candidates, game_pk, CASE WHEN game_pk IS NOT NULL THEN fits END AS as_listed
FROM r
"""
