"""Declared schemas of the landed tables and typed readers.

Tables are read under an explicit schema (no inference), so a drifting file
fails loudly instead of silently changing a column type. Readers return the
raw rows; cleaning such as NaN handling and version selection happens in
operators, so every job sees the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

# Column order and types of a landed pitch file, as the feed delivers it.
PITCH_FIELDS = [
    ("pitch_type", S), ("game_date", T.DateType()), ("release_speed", D),
    ("release_pos_x", D), ("release_pos_z", D), ("player_name", S),
    ("batter", L), ("pitcher", L), ("events", S), ("description", S),
    ("spin_dir", D), ("spin_rate_deprecated", D), ("zone", I), ("des", S),
    ("game_type", S), ("stand", S), ("p_throws", S), ("home_team", S),
    ("away_team", S), ("type", S), ("bb_type", S), ("balls", I),
    ("strikes", I), ("game_year", I), ("pfx_x", D), ("pfx_z", D),
    ("plate_x", D), ("plate_z", D), ("on_3b", L), ("on_2b", L), ("on_1b", L),
    ("outs_when_up", I), ("inning", I), ("inning_topbot", S),
    ("launch_speed", D), ("launch_angle", D),
    ("estimated_ba_using_speedangle", D), ("estimated_woba_using_speedangle", D),
    ("game_pk", L), ("at_bat_number", I), ("pitch_number", I),
    ("pitch_name", S), ("home_score", I), ("away_score", I),
    ("post_home_score", I), ("post_away_score", I),
    ("updated_at", T.TimestampNTZType()),
]

PITCH_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PITCH_FIELDS])
PITCH_COLUMNS = [n for n, _ in PITCH_FIELDS]
PITCH_KEY = ["game_pk", "at_bat_number", "pitch_number"]
DOUBLE_PITCH_COLUMNS = [n for n, t in PITCH_FIELDS if isinstance(t, T.DoubleType)]
# Columns that mostly stay the same from one pitch to the next: those of the game, the
# half-inning and the at-bat.
STEADY_PITCH_COLUMNS = ["game_date", "game_pk", "game_year", "game_type", "home_team", "away_team", "spin_dir",
                        "spin_rate_deprecated", "inning", "inning_topbot", "pitcher", "p_throws", "player_name",
                        "home_score", "away_score", "post_home_score", "post_away_score", "on_3b", "on_2b", "on_1b",
                        "outs_when_up", "at_bat_number", "batter", "stand"]

REGISTER_SCHEMA = T.StructType([
    T.StructField("key_person", S), T.StructField("key_mlbam", L),
    T.StructField("key_retro", S), T.StructField("key_bbref", S),
    T.StructField("key_fangraphs", L), T.StructField("name_last", S),
    T.StructField("name_first", S), T.StructField("mlb_played_first", D),
    T.StructField("mlb_played_last", D),
])

STINT_SCHEMA = T.StructType([
    T.StructField("playerID", S), T.StructField("yearID", I),
    T.StructField("stint", I), T.StructField("teamID", S),
    T.StructField("lgID", S),
])

BETTING_LINE_SCHEMA = T.StructType([
    T.StructField("season", I), T.StructField("source_file", S),
    T.StructField("Date", I), T.StructField("Rot", I), T.StructField("VH", S),
    T.StructField("Team", S), T.StructField("Pitcher", S),
    T.StructField("Open", I), T.StructField("Close", I),
    T.StructField("OpenTotal", D), T.StructField("CloseTotal", D),
    T.StructField("OpenOU", D), T.StructField("CloseOU", D),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", L), T.StructField("game_pk", L), T.StructField("at_bat_number", I),
    T.StructField("pitch_number", I), T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "pitches": PITCH_SCHEMA,
    "player_register": REGISTER_SCHEMA,
    "batting_stints": STINT_SCHEMA,
    "betting_lines": BETTING_LINE_SCHEMA,
    "pitch_deliveries": DELIVERY_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def nan_to_null(c: Column) -> Column:
    """NaN is a missing measurement, the same as NULL."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def typed_pitch_columns(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column and give ``updated_at`` the
    session-zone timestamp type (wall-clock value unchanged)."""
    exprs = []
    for name in df.columns:
        field = df.schema[name]
        if isinstance(field.dataType, T.DoubleType):
            exprs.append(nan_to_null(F.col(name)).alias(name))
        elif name == "updated_at" and isinstance(field.dataType, T.TimestampNTZType):
            exprs.append(F.col(name).cast("timestamp").alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def typed_times(df: DataFrame) -> DataFrame:
    """Every wall-clock time as a timestamp of the session's zone."""
    return df.withColumns({f.name: F.col(f.name).cast("timestamp") for f in df.schema if isinstance(f.dataType, T.TimestampNTZType)})


def read_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed pitch row (all versions, repeats included), NaN as NULL."""
    return typed_pitch_columns(read_table(spark, tables_dir, "pitches"))
