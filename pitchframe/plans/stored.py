"""Stored jobs: landing, version merge, feature, batter-day, register and odds tables.

Each job keeps a Parquet table below a ``store`` folder on shared storage and
updates it so that a rerun changes nothing and a job stopped at any point
completes on restart without loss or duplicates. Jobs over the pitch feed take
its table, one file or a folder of part files, as a stream that ends when every
file present is done; the stream's checkpoint knows which files are
(:mod:`pitchframe.streaming.feed`).

Layout below ``store``::

    raw_pitches/game_date=...       valid landed rows, every version
    pitch_quarantine/batch=...      rejected rows with their reason
    current_pitches/game_date=...   the latest version of every pitch
    game_features/game_date=...     one pre-game feature row per game
    player_register/                one row per MLB ID
    batter_daily/game_date=...      batter-day lines with teams
    batter_daily_pitches/           what these lines need of the latest version of every pitch
    training_set/season=...         one training row per game
    betting_lines/season=...        typed odds of all seasons
    _checkpoints/, _staging/, _runs/    progress of the jobs
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.functions.columns import XBA
from pitchframe.operators import batting, lines, players, trailing, validation
from pitchframe.operators.games import HEADER_COLUMNS
from pitchframe.operators.trailing import FEATURE_COLUMNS
from pitchframe.operators.versions import current_pitches, latest_versions, mark_current
from pitchframe.session import discard, materialize
from pitchframe.sources.storage import (DAY, append_keyed, days_of, exists, mark, merge_days,
                                        overwrite_partitions, read_report, read_stored, remove_own,
                                        scan_stored_table)
from pitchframe.sources.tables import (DOUBLE_PITCH_COLUMNS, PITCH_COLUMNS, PITCH_KEY, PITCH_SCHEMA, REGISTER_SCHEMA,
                                       typed_pitch_columns)
from pitchframe.streaming.feed import finish, follow, merge_versions, pitch_stream, report_keeper, version_staging

log = logging.getLogger(__name__)


def _take(spark: SparkSession, source: str, store: str, job: str, take) -> None:
    finish(follow(pitch_stream(spark, source), f"{store}/_checkpoints/{job}", take))


def _no_pitches(spark: SparkSession) -> DataFrame:
    return typed_pitch_columns(spark.createDataFrame([], PITCH_SCHEMA))


def _stored_pitches(spark: SparkSession, path: str) -> DataFrame:
    stored = read_stored(spark, path)
    return _no_pitches(spark) if stored is None else stored.select(*PITCH_COLUMNS)


# --- landing -----------------------------------------------------------------

def land_pitches(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Land new pitch files: validate, quarantine, store the valid rows.

    Rejected rows go to ``pitch_quarantine`` (one partition per batch,
    overwritten on replay); valid rows are merged into ``raw_pitches`` so that
    each distinct row is stored once, even when two files deliver it. Returns
    the stored table.
    """
    def distinct(rows: DataFrame) -> DataFrame:
        # Repeats are found by sorting, in the order in which the days are written: a
        # hash table of whole rows would take several times the memory.
        # Rows that differ only in the sign of a zero are repeats, stored without it.
        unsigned = rows.withColumns({c: F.col(c) + F.lit(0.0) for c in DOUBLE_PITCH_COLUMNS})
        return latest_versions(unsigned, list(dict.fromkeys([DAY, *PITCH_KEY, *rows.columns])))

    def missing(incoming: DataFrame, stored: DataFrame) -> DataFrame:
        return incoming.subtract(stored)

    def take(batch: DataFrame, number: int) -> None:
        rejected = validation.rejected_pitches(batch)
        rejected.write.mode("overwrite").parquet(f"{store}/pitch_quarantine/batch={number}")
        staging = f"{store}/_staging/raw_pitches/{number}"
        merge_days(validation.valid_rows(batch), f"{store}/raw_pitches", staging, distinct, missing)
        remove_own(spark, staging)

    _take(spark, source, store, "land_pitches", take)
    return _stored_pitches(spark, f"{store}/raw_pitches")


def pitch_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Key columns and reason of every distinct rejected row landed so far."""
    rejected = read_stored(spark, f"{store}/pitch_quarantine")
    return validation.quarantine_report(
        validation.rejected_pitches(_no_pitches(spark)) if rejected is None else rejected.drop("batch"))


# --- current versions --------------------------------------------------------

def merge_pitch_versions(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Upsert new pitch files into ``current_pitches``, the latest version of
    every pitch. A version older than the stored one changes nothing; a
    newer one replaces the whole row. Only the days that got a newer version
    are rewritten."""
    def take(batch: DataFrame, number: int) -> None:
        merge_versions(batch, number, store)
        remove_own(spark, version_staging(store, number))

    _take(spark, source, store, "merge_pitch_versions", take)
    return _stored_pitches(spark, f"{store}/current_pitches")


def current_versions(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored ``current_pitches`` for reports, marked so that no version is chosen
    from it again, or None when there is no such table."""
    path = f"{store.rstrip('/')}/current_pitches"
    kept = read_stored(spark, path) if exists(spark, path) else None
    return None if kept is None else mark_current(kept.select(*PITCH_COLUMNS))


# --- batter-day table ----------------------------------------------------------

def refresh_batter_daily(spark: SparkSession, source: str, store: str, register: DataFrame,
                         stints: DataFrame) -> DataFrame:
    """Keep ``batter_daily`` equal to the batter-day table over all pitches
    landed so far, recomputing only the days that got a new version. All new
    files are one batch. Of each pitch only the columns that the table needs are kept."""
    kept = f"{store}/batter_daily_pitches"
    keeper = report_keeper(kept, f"{store}/batter_daily", lambda current: batting.batter_daily_table(current, register, stints))
    pitches = pitch_stream(spark, source).select(*PITCH_KEY, DAY, "updated_at", "batter", XBA)
    finish(follow(pitches, f"{kept}/_checkpoint", keeper))
    empty = spark.createDataFrame([], f"game_date date, batter bigint, at_bats bigint, {XBA} double, teamID string")
    stored = read_report(spark, f"{store}/batter_daily")
    return empty if stored is None else stored.select(*empty.columns)


# --- game features -------------------------------------------------------------

def _game_day_chunks(days: list[dt.date], span: int) -> list[tuple[dt.date, dt.date]]:
    """Cut sorted game days into chunks covering at most ``span`` calendar
    days each; days without games (the off-season) start no chunk."""
    out = []
    for d in days:
        if out and (d - out[-1][0]).days < span:
            out[-1] = (out[-1][0], d)
        else:
            out.append((d, d))
    return out


def _unfinished_run(spark: SparkSession, runs: str) -> str:
    """The folder of the first run below ``runs`` that has not finished."""
    number = 0
    while exists(spark, f"{runs}/{number}/finished"):
        number += 1
    return f"{runs}/{number}"


def append_game_features(spark: SparkSession, pitches: DataFrame, store: str, first=None,
                         last=None, chunk_days: int = 92) -> DataFrame:
    """Compute feature rows for the games of [first, last] and merge them
    into ``game_features``, keyed by game.

    ``pitches`` are the landed rows (all versions). The range's game days
    (a calendar-bounded list) are cut into chunks spanning at most
    ``chunk_days``; each chunk reads only its days and the 28 days
    before them (date filters reach the scan), computes all games of its days
    and replaces these days. A run that was stopped goes on with its missing
    chunks; a run after a finished one computes everything anew, so it takes in
    games and corrections that have landed since.
    """
    in_range = pitches
    if first is not None:
        in_range = in_range.where(F.col(DAY) >= F.lit(_as_date(first)))
    if last is not None:
        in_range = in_range.where(F.col(DAY) <= F.lit(_as_date(last)))
    target, columns = f"{store}/game_features", [*HEADER_COLUMNS, *FEATURE_COLUMNS]
    run = _unfinished_run(spark, f"{store}/_runs/game_features/{first}_{last}_{chunk_days}")
    for start, end in _game_day_chunks(days_of(in_range), chunk_days):
        if exists(spark, f"{run}/{start}_{end}"):
            continue
        lo = start - dt.timedelta(days=trailing.WINDOW_DAYS)
        # Read in several branches, so versions are chosen once.
        window = materialize(current_pitches(pitches.where(F.col(DAY).between(F.lit(lo), F.lit(end)))))
        targets = window.where(F.col(DAY).between(F.lit(start), F.lit(end)))
        overwrite_partitions(trailing.game_features(targets, window).select(*columns), target)
        discard(window)
        mark(spark, f"{run}/{start}_{end}")
    mark(spark, f"{run}/finished")
    stored = read_stored(spark, target)
    return (trailing.game_features(_no_pitches(spark)) if stored is None else stored).select(*columns)


def _as_date(v) -> dt.date:
    return v if isinstance(v, dt.date) and not isinstance(v, dt.datetime) else dt.date.fromisoformat(str(v)[:10])


# --- register ----------------------------------------------------------------------

REGISTER_STORED = T.StructType([f for f in REGISTER_SCHEMA.fields if f.name != "key_person"])


def load_player_register(spark: SparkSession, register: DataFrame, store: str) -> DataFrame:
    """Append the cleaned register to ``player_register``, keyed on MLB ID, and
    log how many rows the table then has.

    The typed table is created only when absent. Only keys not yet stored
    are appended (an anti join on the key); among new rows sharing a key the
    one with the least ``key_person`` wins. A rerun appends nothing.
    """
    path = f"{store}/player_register"
    append_keyed(spark, players.clean_register(register), path, ["key_mlbam"], ["key_person"], REGISTER_STORED)
    stored, count = scan_stored_table(spark, path)
    log.info("player_register has %d rows", count)
    return stored.select(*REGISTER_STORED.fieldNames())


# --- training set -------------------------------------------------------------------

def write_training_set(spark: SparkSession, games: DataFrame, store: str) -> DataFrame:
    """Write the training set, one partition per season, as the table that the
    over/under models are trained on; a rerun replaces the seasons it has."""
    overwrite_partitions(games, f"{store}/training_set", "season")
    stored = read_stored(spark, f"{store}/training_set")
    return (games if stored is None else stored).select(*games.columns)


# --- odds ----------------------------------------------------------------------------

def ingest_odds(spark: SparkSession, raw_lines: DataFrame, store: str) -> DataFrame:
    """Write the typed betting-line table of all seasons, one partition per
    season; rerunning replaces the same partitions."""
    typed = lines.ingest_odds(raw_lines)
    overwrite_partitions(typed, f"{store}/betting_lines", "season")
    stored = read_stored(spark, f"{store}/betting_lines")
    return (typed if stored is None else stored).select(*typed.columns)
