"""Stored jobs: results equal the batch definitions, reruns change nothing,
a job stopped before or during its commit completes on restart, and new
files are taken in exactly once."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import oracle
from pitchframe.functions.columns import XBA
from pitchframe.operators import batting, validation, versions
from pitchframe.operators.versions import current_pitches
from pitchframe.plans import jobs, stored
from pitchframe.sources import storage
from pitchframe.sources.tables import PITCH_COLUMNS, PITCH_KEY, PITCH_SCHEMA, SCHEMAS, read_table, typed_pitch_columns


def rows_of(df):
    return oracle.normalized_rows(oracle.spark_rows(df))


def write_file(df, folder, name):
    """One Parquet file ``name`` in ``folder`` holding ``df``'s rows."""
    tmp = tempfile.mkdtemp(prefix="one-file-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    src = glob.glob(f"{tmp}/part-*.parquet")[0]
    shutil.copyfile(src, f"{folder}/{name}")


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "pitches").cache()


@pytest.fixture(scope="module")
def odd_rows(spark, raw):
    """Made-up failing rows for the test: one per validation rule, plus a
    repeat of the bad-xBA row."""
    typed = typed_pitch_columns(raw)
    base = typed.where(validation.rejection_reason().isNull()).limit(1).collect()[0].asDict()
    bad = []
    for change in [{"batter": None}, {"pitch_number": 0}, {"inning_topbot": "top"},
                   {"estimated_ba_using_speedangle": 1.5},
                   {"estimated_ba_using_speedangle": 1.5}]:
        r = dict(base)
        r.update(change)
        r["game_pk"] = 990000001
        bad.append(r)
    return spark.createDataFrame([tuple(r[c] for c in PITCH_COLUMNS) for r in bad], PITCH_SCHEMA)


@pytest.fixture(scope="module")
def landing(spark, raw, odd_rows):
    """Three files: the newest-first half, the rest, and a file repeating
    part of the first plus the odd rows."""
    folder = tempfile.mkdtemp(prefix="landing-")
    cut = raw.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    write_file(raw.where(F.col("updated_at") >= cut), folder, "a.parquet")
    write_file(raw.where(F.col("updated_at") < cut), folder, "b.parquet")
    write_file(raw.where(F.col("updated_at") >= cut).limit(200).unionByName(odd_rows),
               folder, "c.parquet")
    return folder


def test_land_pitches_matches_validation_and_reruns(spark, raw, odd_rows, landing):
    store = tempfile.mkdtemp(prefix="store-")
    got = stored.land_pitches(spark, landing, store)
    everything = typed_pitch_columns(raw.unionByName(odd_rows))
    expected = validation.valid_pitches(everything)
    assert rows_of(got) == rows_of(expected)
    quarantine = stored.pitch_quarantine(spark, store)
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["bad_half", "bad_number", "bad_xba", "missing_key"]
    again = stored.land_pitches(spark, landing, store)
    assert rows_of(again) == rows_of(expected)
    assert stored.pitch_quarantine(spark, store).count() == 4


def test_land_pitches_takes_new_files_once(spark, raw, landing):
    folder = tempfile.mkdtemp(prefix="landing-")
    first = raw.where(F.col("game_date") <= F.lit("2018-04-07"))
    later = raw.where(F.col("game_date") > F.lit("2018-04-07"))
    write_file(first, folder, "1.parquet")
    store = tempfile.mkdtemp(prefix="store-")
    stored.land_pitches(spark, folder, store)
    write_file(later, folder, "2.parquet")
    got = stored.land_pitches(spark, folder, store)
    assert rows_of(got) == rows_of(validation.valid_pitches(typed_pitch_columns(raw)))


def stop_in_commit(monkeypatch, remove_day):
    """The next commit stops before it has replaced any day, or after it has
    removed one."""
    def stopped(df, path, column="game_date"):
        monkeypatch.undo()
        if remove_day:
            shutil.rmtree(sorted(glob.glob(f"{path}/game_date=*"))[0])
        raise RuntimeError("stopped in the commit")

    monkeypatch.setattr(storage, "overwrite_partitions", stopped)


@pytest.mark.parametrize("remove_day", [False, True])
def test_merge_versions_out_of_order_and_restart(spark, raw, monkeypatch, remove_day):
    """Newest versions arrive first; the older file must not overwrite them.
    The second batch stops in its commit, and before the restart another file
    arrives whose name sorts first."""
    folder, store = tempfile.mkdtemp(prefix="versions-"), tempfile.mkdtemp(prefix="store-")
    low, high = raw.agg(F.percentile_approx("updated_at", [0.3, 0.6])).first()[0]
    write_file(raw.where(F.col("updated_at") >= high), folder, "5.parquet")
    stored.merge_pitch_versions(spark, folder, store)
    write_file(raw.where(F.col("updated_at") < low), folder, "6.parquet")
    stop_in_commit(monkeypatch, remove_day)
    with pytest.raises(StreamingQueryException):
        stored.merge_pitch_versions(spark, folder, store)
    write_file(raw.where((F.col("updated_at") >= low) & (F.col("updated_at") < high)), folder, "1.parquet")
    expected = rows_of(current_pitches(typed_pitch_columns(raw)))
    assert rows_of(stored.merge_pitch_versions(spark, folder, store)) == expected
    assert rows_of(stored.merge_pitch_versions(spark, folder, store)) == expected


def test_append_game_features_overlapping_ranges(spark, data_root):
    tables = f"{data_root}/sf0.001"
    raw = jobs._pitches(spark, tables).select(*jobs.FEATURE_INPUT, "updated_at")
    store = tempfile.mkdtemp(prefix="store-")
    stored.append_game_features(spark, raw, store, dt.date(2018, 4, 1), dt.date(2018, 4, 9),
                                chunk_days=5)
    got = stored.append_game_features(spark, raw, store, dt.date(2018, 4, 6),
                                      dt.date(2018, 4, 15), chunk_days=5)
    expected = jobs.game_features(spark, tables)
    assert rows_of(got) == rows_of(expected)
    assert got.count() == got.select("game_pk").distinct().count()


def test_append_game_features_takes_in_what_landed_since(spark, data_root, monkeypatch):
    """The first run sees half the games and is stopped after a chunk; the second
    completes it; the third, over the same range, sees every game."""
    tables = f"{data_root}/sf0.001"
    raw = jobs._pitches(spark, tables).select(*jobs.FEATURE_INPUT, "updated_at")
    half, store = raw.where("game_pk % 2 = 0"), tempfile.mkdtemp(prefix="store-")
    computed, real = [], stored.overwrite_partitions

    def counted(df, path):
        if len(computed) == 1:
            computed.append("stopped")
            raise RuntimeError("stopped in the second chunk")
        computed.append(df.count())
        real(df, path)

    monkeypatch.setattr(stored, "overwrite_partitions", counted)
    with pytest.raises(RuntimeError):
        stored.append_game_features(spark, half, store, chunk_days=5)
    first = stored.append_game_features(spark, half, store, chunk_days=5)
    assert sum(n for n in computed if n != "stopped") == first.count() == half.select("game_pk").distinct().count()
    assert rows_of(stored.append_game_features(spark, raw, store, chunk_days=5)) == rows_of(
        jobs.game_features(spark, tables))


def test_load_player_register_keeps_stored_rows(spark, data_root):
    register = read_table(spark, f"{data_root}/odd", "player_register")
    store = tempfile.mkdtemp(prefix="store-")
    one = register.where(F.col("key_mlbam").isNotNull()).orderBy("key_person").limit(1)
    renamed = one.withColumn("name_last", F.lit("Stored First"))
    stored.load_player_register(spark, renamed, store)
    got = stored.load_player_register(spark, register, store)
    key = one.first()["key_mlbam"]
    assert got.where(F.col("key_mlbam") == key).first()["name_last"] == "Stored First"
    assert got.count() == got.select("key_mlbam").distinct().count()
    again = stored.load_player_register(spark, register, store)
    assert rows_of(again) == rows_of(got)


def test_refresh_batter_daily_batches(spark, data_root, raw):
    """Pitches arrive in three files, newest first, the last repeating rows
    already seen: the table equals the batch definition, and a batch of
    repeats changes no day."""
    tables = f"{data_root}/sf0.001"
    folder = tempfile.mkdtemp(prefix="batches-")
    q1, q2 = (raw.agg(F.percentile_approx("updated_at", [0.33, 0.66])).first()[0])
    write_file(raw.where(F.col("updated_at") >= q2), folder, "1.parquet")
    write_file(raw.where(F.col("updated_at") < q1), folder, "2.parquet")
    write_file(raw.where((F.col("updated_at") >= q1) & (F.col("updated_at") < q2)),
               folder, "3.parquet")
    store = tempfile.mkdtemp(prefix="store-")
    register = read_table(spark, tables, "player_register")
    stints = read_table(spark, tables, "batting_stints")
    got = stored.refresh_batter_daily(spark, folder, store, register, stints)
    expected = batting.batter_daily_table(current_pitches(typed_pitch_columns(raw)), register,
                                          stints)
    assert rows_of(got) == rows_of(expected)
    # Of the pitches, only what the table needs is kept.
    kept = spark.read.parquet(f"{store}/batter_daily_pitches/current_pitches")
    assert set(kept.columns) == {*PITCH_KEY, "game_date", "updated_at", "batter", XBA}
    # A batch of repeats changes no day, so the table's files stay.
    files = sorted(glob.glob(f"{store}/batter_daily/*/*.parquet"))
    write_file(raw.limit(300), folder, "4.parquet")
    again = stored.refresh_batter_daily(spark, folder, store, register, stints)
    assert rows_of(again) == rows_of(expected)
    assert sorted(glob.glob(f"{store}/batter_daily/*/*.parquet")) == files


def test_refresh_batter_daily_removes_empty_days(spark, data_root, raw):
    """A made-up correction gives all pitches of a day to a batter without a team: the
    day's rows go."""
    tables = f"{data_root}/sf0.001"
    folder, store = tempfile.mkdtemp(prefix="batches-"), tempfile.mkdtemp(prefix="store-")
    register, stints = (read_table(spark, tables, t) for t in ("player_register", "batting_stints"))
    day = raw.agg(F.min("game_date")).first()[0]
    write_file(raw, folder, "1.parquet")
    before = stored.refresh_batter_daily(spark, folder, store, register, stints)
    assert before.where(F.col("game_date") == F.lit(day)).count()
    corrected = raw.where(F.col("game_date") == F.lit(day)).withColumns(
        {"updated_at": F.expr("updated_at + interval 20 days"), "batter": F.lit(-7).cast("long")})
    write_file(corrected, folder, "2.parquet")
    after = stored.refresh_batter_daily(spark, folder, store, register, stints)
    assert rows_of(after) == rows_of(batting.batter_daily_table(
        current_pitches(typed_pitch_columns(raw.unionByName(corrected))), register, stints))
    assert after.where(F.col("game_date") == F.lit(day)).count() == 0


def test_one_file_and_a_folder_of_part_files(spark, data_root, raw):
    """Every job over the pitch feed gives the same rows for both."""
    tables, parts = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="tables-")
    for name in ("player_register", "batting_stints"):
        shutil.copyfile(f"{tables}/{name}.parquet", f"{parts}/{name}.parquet")
    raw.repartition(3).write.parquet(f"{parts}/pitches.parquet")
    for job in (jobs.land_pitches, jobs.pitch_quarantine, jobs.merge_pitch_versions, jobs.refresh_batter_daily,
                jobs.live_batter_daily, jobs.live_game_scores, jobs.live_pitcher_counts):
        rows = rows_of(job(spark, parts))
        assert rows == rows_of(job(spark, tables)) and (rows or job is jobs.pitch_quarantine)


def test_empty_feed(spark):
    """Jobs over a feed without rows return empty tables of the right columns."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.land_pitches, jobs.pitch_quarantine, jobs.merge_pitch_versions, jobs.refresh_batter_daily,
                jobs.append_game_features, jobs.ingest_odds, jobs.live_batter_daily, jobs.live_game_scores,
                jobs.live_pitcher_counts, jobs.team_roster_pitches, jobs.team_qualified_batters,
                jobs.team_day_features, jobs.over_under_model):
        found = job(spark, folder)
        assert found.count() == 0 and found.columns, job.__name__


def test_ingest_odds_reference(spark, data_root):
    from pitchframe.operators import lines
    tables = f"{data_root}/odd"
    got = stored.ingest_odds(spark, read_table(spark, tables, "betting_lines"),
                             tempfile.mkdtemp(prefix="store-"))
    assert oracle.diff(got, oracle.duck(tables), lines.INGEST_ODDS_SQL) == ""


def test_version_sql_matches(spark, data_root):
    tables = f"{data_root}/odd"
    got = current_pitches(jobs._pitches(spark, tables))
    assert oracle.diff(got, oracle.duck(tables), versions.MERGE_PITCH_VERSIONS_SQL) == ""
