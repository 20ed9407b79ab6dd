"""Pitch versions: the feed re-publishes a pitch when it reclassifies it, and
repeats some deliveries. Every measure is taken over the *current* version:
per pitch key the row with the latest ``updated_at``.

Versions of one pitch share its game, date, batter and pitcher; corrections
change its classification and measurements. Filters on those columns may
therefore run before version selection, where they reach the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.session import shuffle_partitions
from pitchframe.sources.tables import PITCH_KEY


# Column metadata of rows that are known to be current.
CURRENT = {"current": True}


def mark_current(pitches: DataFrame) -> DataFrame:
    """Note on ``updated_at`` that ``pitches`` has only the latest version of each
    pitch. Filters and selections keep the note, unions may too: unite before marking."""
    return pitches.withMetadata("updated_at", CURRENT)


def whole_games(pitches: DataFrame) -> DataFrame:
    """``pitches`` with all rows of a game in one partition.

    The number of partitions is given, so that adaptive execution does not merge them.
    It goes by compressed bytes, and narrow pitch rows shrink so much that a merged
    partition would have millions of them to sort."""
    return pitches.repartition(shuffle_partitions(pitches.sparkSession), "game_pk")


def current_pitches(pitches: DataFrame) -> DataFrame:
    """Keep the latest version of every pitch. Rows marked as current are returned as
    they are.

    All pitches of a game, a few hundred, meet in one partition, not only the
    versions of each pitch. Aggregates by game then need no further shuffle, and
    those by player or day combine a game's pitches before theirs. Unused columns are
    pruned below the shuffle.
    """
    if pitches.schema["updated_at"].metadata == CURRENT:
        return pitches
    return latest_versions(whole_games(pitches), PITCH_KEY)


def latest_versions(pitches: DataFrame, key: list[str]) -> DataFrame:
    """The row with the latest ``updated_at`` of each ``key``. Rows tied on both are
    identical, so any one stands."""
    w = Window.partitionBy(*key).orderBy(F.col("updated_at").desc())
    return (pitches.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


DEPRECATED = re.compile("deprecated")


def drop_deprecated_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose name contains 'deprecated' (case-sensitive).

    Only the name decides, so a retired field without the marker, such as
    ``spin_dir``, stays.
    """
    return df.select(*[c for c in df.columns if not DEPRECATED.search(c)])


def _nan_free_columns() -> str:
    # The NaN test goes through text: DuckDB folds isnan() to false from
    # Parquet statistics that do not record NaN.
    from pitchframe.sources.tables import DOUBLE_PITCH_COLUMNS
    return ", ".join(f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}"
                     for c in DOUBLE_PITCH_COLUMNS)


# DuckDB SQL over a view ``pitches`` of the landed rows: ``px`` is every row
# with NaN read as NULL, ``cur`` the current version of every pitch. Reference
# queries start with ``WITH`` + this text.
CURRENT_PITCHES_CTE = (
    f"px AS (SELECT * REPLACE ({_nan_free_columns()}) FROM pitches), "
    "cur AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER ("
    "PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY updated_at DESC) AS _rn "
    "FROM px) WHERE _rn = 1)")

DROP_DEPRECATED_COLUMNS_SQL = (
    f"WITH {CURRENT_PITCHES_CTE} SELECT * EXCLUDE (spin_rate_deprecated) FROM cur")

MERGE_PITCH_VERSIONS_SQL = f"WITH {CURRENT_PITCHES_CTE} SELECT * FROM cur"
