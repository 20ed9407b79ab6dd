"""Opponent-adjusted xBA against a dense solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe.functions.columns import XBA, season_of
from pitchframe.operators import opponents
from pitchframe.plans import jobs


def dense_effects(balls):
    """One season's (batter, pitcher, xba) rows, solved with one matrix."""
    keys = sorted({("batter", b) for b, _, _ in balls} | {("pitcher", p) for _, p, _ in balls})
    at, mean = {k: i for i, k in enumerate(keys)}, np.mean([x for *_, x in balls])
    left, right = np.eye(len(keys)) * opponents.PRIOR_BALLS, np.zeros(len(keys))
    for b, p, x in balls:
        i, j = at["batter", b], at["pitcher", p]
        for k in (i, j):
            right[k] += x - mean
            left[k, i] += 1
            left[k, j] += 1
    return dict(zip(keys, mean + np.linalg.solve(left, right)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_dense_solution(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    balls = jobs._current(spark, tables).where(F.col(XBA).isNotNull()).select(
        season_of("game_date").alias("season"), "batter", "pitcher", XBA).collect()
    found = jobs.opponent_adjusted_xba(spark, tables).collect()
    count = 0
    for season in {r.season for r in balls}:
        want = dense_effects([tuple(r)[1:] for r in balls if r.season == season])
        own = {(r.role, r.player): r for r in found if r.season == season}
        assert own.keys() == want.keys()
        assert all(r.adjusted_xba == pytest.approx(want[k], abs=1e-9) for k, r in own.items())
        count += len(own)
    assert count == len(found)


def test_equal_xba_needs_no_correction(spark):
    rows = [(2020, b, p, 0.25) for b in range(5) for p in range(3, 7)]
    current = spark.createDataFrame(rows, f"year int, batter long, pitcher long, {XBA} double").withColumn(
        "game_date", F.make_date("year", F.lit(5), F.lit(1)))
    found = opponents.opponent_adjusted_xba(current).collect()
    assert len(found) == 9 and all(r.adjusted_xba == pytest.approx(r.xba) == pytest.approx(0.25) for r in found)
    assert opponents.opponent_adjusted_xba(current.limit(0)).collect() == []
