"""Live views: after every file has streamed in, in any order and with
repeats, each view equals its batch definition; a restart over the same
files changes nothing, and a later correction is applied."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import oracle
from pitchframe.operators import batting
from pitchframe.operators.versions import current_pitches
from pitchframe.sources import storage
from pitchframe.sources.tables import read_table, typed_pitch_columns
from pitchframe.streaming import live


def write_file(df, folder, name):
    tmp = tempfile.mkdtemp(prefix="one-file-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    shutil.copyfile(glob.glob(f"{tmp}/part-*.parquet")[0], f"{folder}/{name}")


def rows_of(df):
    return oracle.normalized_rows(oracle.spark_rows(df))


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """The sf0.001 pitches as three files, newest first, the third
    repeating part of the first."""
    raw = read_table(spark, f"{data_root}/sf0.001", "pitches").cache()
    folder = tempfile.mkdtemp(prefix="feed-")
    cut = raw.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    write_file(raw.where(F.col("updated_at") >= cut), folder, "1.parquet")
    write_file(raw.where(F.col("updated_at") < cut), folder, "2.parquet")
    write_file(raw.where(F.col("updated_at") >= cut).limit(500), folder, "3.parquet")
    return raw, folder


def test_batter_daily_stream_equals_batch(spark, feed):
    raw, folder = feed
    store = tempfile.mkdtemp(prefix="live-")
    got = live.run_view(spark, "batter_daily", folder, store)
    expected = batting.batter_daily_line(current_pitches(typed_pitch_columns(raw)))
    assert rows_of(got) == rows_of(expected)
    assert rows_of(live.run_view(spark, "batter_daily", folder, store)) == rows_of(expected)


def test_game_scores_and_pitcher_counts(spark, feed):
    raw, folder = feed
    store = tempfile.mkdtemp(prefix="live-")
    cur = current_pitches(typed_pitch_columns(raw))
    scores = live.run_view(spark, "game_scores", folder, store)
    expected = cur.groupBy("game_pk").agg(
        F.max("post_home_score").alias("home_score"), F.max("post_away_score").alias("away_score"),
        F.max("at_bat_number").alias("last_at_bat"), F.count(F.lit(1)).alias("pitches"),
        F.max("updated_at").alias("last_update"))
    assert rows_of(scores) == rows_of(expected)
    counts = live.run_view(spark, "pitcher_counts", folder, store)
    expected = cur.groupBy("game_pk", "pitcher").agg(
        F.count(F.lit(1)).alias("pitches"), F.count_distinct("at_bat_number").alias("batters_faced"),
        F.count(F.when(F.col("events").isin("strikeout", "strikeout_double_play"), 1))
        .alias("strikeouts"),
        F.max("updated_at").alias("last_pitch_at"))
    assert rows_of(counts) == rows_of(expected)


def test_late_correction_is_applied(spark, feed):
    """A made-up later version of one pitch, arriving after the rest,
    rescoring its home score, must change that game's live score."""
    raw, folder = feed
    own = tempfile.mkdtemp(prefix="feed-")
    for f in sorted(glob.glob(f"{folder}/*.parquet")):
        shutil.copyfile(f, f"{own}/{f.rsplit('/', 1)[1]}")
    store = tempfile.mkdtemp(prefix="live-")
    live.run_view(spark, "game_scores", own, store)
    one = raw.orderBy("game_pk", "at_bat_number", "pitch_number").limit(1)
    fixed = (one.withColumn("post_home_score", F.lit(99))
             .withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 1 DAY")))
    write_file(fixed, own, "4.parquet")
    got = live.run_view(spark, "game_scores", own, store)
    game = one.first()["game_pk"]
    assert got.where(F.col("game_pk") == game).first()["home_score"] == 99


def test_late_file_with_an_old_modification_time(spark, feed):
    """A file that is moved in long after it was written still counts."""
    raw, folder = feed
    own, store = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="live-")
    shutil.copyfile(f"{folder}/1.parquet", f"{own}/1.parquet")
    live.run_view(spark, "pitcher_counts", own, store)
    shutil.copyfile(f"{folder}/2.parquet", f"{own}/2.parquet")
    written = time.time() - 400 * 86400
    os.utime(f"{own}/2.parquet", (written, written))
    got = live.run_view(spark, "pitcher_counts", own, store)
    expected = live.pitcher_counts(current_pitches(typed_pitch_columns(raw))).select(*got.columns)
    assert got.agg(F.sum("pitches")).first() == expected.agg(F.sum("pitches")).first()
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize("remove_day", [False, True])
def test_restart_after_a_stop_in_the_commit(spark, feed, monkeypatch, remove_day):
    """The batch stops before or after a day of the stored versions is removed;
    another file arrives before the restart."""
    raw, folder = feed
    own, store = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="live-")
    shutil.copyfile(f"{folder}/1.parquet", f"{own}/b.parquet")
    live.run_view(spark, "pitcher_counts", own, store)

    def stopped(df, path, column="game_date"):
        monkeypatch.undo()
        if remove_day:
            shutil.rmtree(sorted(glob.glob(f"{path}/game_date=*"))[0])
        raise RuntimeError("stopped in the commit")

    half = raw.agg(F.percentile_approx("updated_at", 0.25)).first()[0]
    cut = raw.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    write_file(raw.where(F.col("updated_at") < half), own, "c.parquet")
    monkeypatch.setattr(storage, "overwrite_partitions", stopped)
    with pytest.raises(StreamingQueryException):
        live.run_view(spark, "pitcher_counts", own, store)
    write_file(raw.where((F.col("updated_at") >= half) & (F.col("updated_at") < cut)), own, "a.parquet")
    got = live.run_view(spark, "pitcher_counts", own, store)
    expected = live.pitcher_counts(current_pitches(typed_pitch_columns(raw))).select(*got.columns)
    assert rows_of(got) == rows_of(expected)
