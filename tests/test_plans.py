"""Physical plans: filters reach the Parquet scan, and the game-feature plan
has no Cartesian product, Python evaluation or single-partition shuffle."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchframe.operators import versions
from pitchframe.plans import jobs, stored
from pitchframe.sources import storage
from pitchframe.sources.tables import STEADY_PITCH_COLUMNS, read_pitches
from pitchframe.streaming import feed


def rows_of(df) -> list:
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    # Print pushed filters and read schemas in full, and plan against the
    # files rather than frames other tests cached over the same files.
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    spark.catalog.clearCache()
    return f"{data_root}/sf0.001"


def test_player_filter_reaches_scan(spark, tables):
    plan = optimized(jobs.scan_pitcher_range(spark, tables))
    assert "PushedFilters: [IsNotNull(pitcher), EqualTo(pitcher,1900001)]" in plan


def test_date_bounds_reach_scan(spark, tables):
    plan = optimized(jobs.scan_pitches_range(spark, tables, "2018-04-03", "2018-04-05"))
    assert "GreaterThanOrEqual(game_date,2018-04-03)" in plan
    assert "LessThanOrEqual(game_date,2018-04-05)" in plan


def test_scan_reads_only_needed_columns(spark, tables):
    plan = optimized(jobs.batter_daily_line(spark, tables))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        read = line[line.index("ReadSchema"):]
        assert "des:" not in read and "release_speed" not in read


def test_game_features_plan_shape(spark, tables):
    plan = optimized(jobs.game_features(spark, tables))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "SinglePartition"]:
        assert bad not in plan


def test_current_pitches_serve_aggregates_by_game(spark, tables):
    """Versions are chosen with whole games in a partition, which the results by game reuse."""
    plan = executed(jobs.game_results(spark, tables))
    assert plan.count("Exchange ") == 1


def test_partitions_of_whole_games_are_not_merged(spark, tables):
    """Their number is given, so that tasks do not sort more rows than it allows."""
    for report in (jobs.approx_batters_faced(spark, tables), jobs.pitch_outcome_levels(spark, tables),
                   jobs.game_feed_gaps(spark, tables)):
        assert "REPARTITION_BY_NUM" in executed(report)


def test_stored_days_are_combined_and_written_with_one_shuffle(spark, tables, monkeypatch):
    plans = []

    def watched(rows, key):
        latest = versions.latest_versions(rows, key)
        plans.append(executed(latest))
        return latest

    monkeypatch.setattr(stored, "latest_versions", watched)
    monkeypatch.setattr(feed, "latest_versions", watched)
    made = [jobs.land_pitches, jobs.pitch_quarantine, jobs.merge_pitch_versions, jobs.refresh_batter_daily]
    for job in made:
        job(spark, tables)
    assert len(plans) == len(made)
    for plan in plans:
        assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(game_date" in plan


def test_columns_that_repeat_are_shuffled_side_by_side(spark, tables):
    """Whole pitches compress better so; none of their columns is lost."""
    pitches = read_pitches(spark, tables)
    columns = storage.by_day(pitches).columns
    assert sorted(columns) == sorted(pitches.columns)
    assert set(columns[:len(STEADY_PITCH_COLUMNS)]) == set(STEADY_PITCH_COLUMNS)


def test_outcome_levels_count_groups_in_a_given_number_of_partitions(spark, tables):
    """Neither the pitches of games nor the finest groups are merged into larger tasks."""
    assert executed(jobs.pitch_outcome_levels(spark, tables)).count("REPARTITION_BY_NUM") == 2


def test_trailing_windows_are_merged_where_the_days_are(spark, tables):
    """Sketches stay in their player's partition instead of going to every game."""
    assert "Join" not in optimized(jobs.trailing_form_windows(spark, tables))
