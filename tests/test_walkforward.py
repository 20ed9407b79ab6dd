"""Walk-forward estimates: equal to a fit from the games themselves, blind to the
future, and better than the share of overs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe.operators import trailing, training, walkforward
from pitchframe.operators.versions import current_pitches
from pitchframe.plans import jobs
from pitchframe.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def scored(spark, tables):
    return jobs.over_under_backtest(spark, tables).toPandas()


def constant_share(games):
    """The share of overs among the decided games of earlier months."""
    month = games.game_date.map(lambda d: (d.year, d.month))
    decided = games[games.result != "push"].drop_duplicates("game_pk")
    known = decided.game_date.map(lambda d: (d.year, d.month))
    return {m: (decided[known < m].result == "over").mean() for m in set(month)}, month


@pytest.mark.parametrize("job, bound", [("over_under_backtest", 1.0), ("inplay_over_probability", 0.7)])
def test_beats_the_share_of_overs(spark, tables, scored, job, bound):
    results = scored[["game_pk", "result"]]
    rows = scored if job == "over_under_backtest" else getattr(jobs, job)(spark, tables).toPandas().merge(results, on="game_pk")
    shares, month = constant_share(rows)
    share = month.map(shares)
    assert (rows.p_over.isna() == share.isna()).all()
    assert rows.p_over.dropna().between(0, 1).all()
    own = (rows.result != "push") & share.notna()
    over = (rows.result == "over")[own].astype(float)
    assert own.sum() >= 1000
    assert ((rows.p_over[own] - over) ** 2).mean() <= bound * ((share[own] - over) ** 2).mean()


def test_picks_are_settled(scored):
    picked = scored[scored.p_over.notna()]
    assert (picked.pick == np.where(picked.p_over > 0.5, "over", "under")).all()
    want = np.where(picked.result == "push", "push", np.where(picked.pick == picked.result, "won", "lost"))
    assert (picked.outcome == want).all() and scored[scored.p_over.isna()][["pick", "outcome"]].isna().all().all()


def test_later_events_change_no_earlier_estimate(spark, tables, scored):
    """Scores, events and xBA made up anew from a day on."""
    day = dt.date(2019, 6, 14)
    later, cast = F.col("game_date") >= F.lit(day), "int"
    pitches = jobs._pitches(spark, tables).withColumns({
        **{c: F.when(later, (F.col(c) * 3 + 1).cast(cast)).otherwise(F.col(c)) for c in ("post_home_score", "post_away_score")},
        "events": F.when(later, "walk").otherwise(F.col("events")),
        "estimated_ba_using_speedangle": F.when(later, 0.9).otherwise(F.col("estimated_ba_using_speedangle"))})
    current = current_pitches(pitches).cache()
    games = training.training_set(trailing.game_features(current), current, read_table(spark, tables, "betting_lines"))
    changed = walkforward.over_under_backtest(games).toPandas().set_index("game_pk").p_over
    before = scored[scored.game_date <= day].set_index("game_pk").p_over
    assert np.allclose(changed[before.index], before, equal_nan=True)
    assert not np.allclose(changed[scored.game_pk], scored.p_over, equal_nan=True)


def test_weights_equal_a_fit_from_the_games():
    """Sums of made-up games against a ridge regression with extra rows."""
    made = np.random.default_rng(1)
    x = made.normal(2, [1, 5, 0.1], (300, 3))
    y = (x[:, 0] + made.normal(size=300) > 2).astype(float)
    rows = np.column_stack([np.ones(300), x, y])
    intercept, weights = walkforward.model_weights(rows.T @ rows)
    centred = x - x.mean(0)
    extra = np.diag(np.sqrt(walkforward.PENALTY * centred.var(0)))
    plain = np.linalg.lstsq(np.vstack([centred, extra]), np.append(y - y.mean(), np.zeros(3)), rcond=None)[0]
    assert weights == pytest.approx(plain) and intercept == pytest.approx(y.mean() - plain @ x.mean(0))


def test_runs_to_come_by_half_inning(spark):
    """Made-up games of nine innings against a plain count of earlier months' games."""
    pick = random.Random(2)
    pitches, line, games = [], [], {}
    for game in range(90):
        day, home, away, own = dt.date(2020, 4 + game // 30, 1 + game % 30), 0, 0, []
        for inning in range(1, 10):
            for half in ("Top", "bot"):
                home, away = home + (half == "bot") * pick.choice([0, 0, 1, 2]), away + (half == "Top") * pick.choice([0, 0, 1])
                pitches.append((game, day, "H%d" % game, "A", inning, half, home, away))
                own.append(home + away)
        games[game] = (day.month, own, close := pick.choice([7.0, 8.5, 10.0]))
        line.append((game, day, close))
    current = spark.createDataFrame(pitches, "game_pk long, game_date date, home_team string, away_team string, inning int, "
                                             "inning_topbot string, post_home_score int, post_away_score int")
    totals = spark.createDataFrame([(g, d, c, games[g][1][-1], "push" if games[g][1][-1] == c else "over" if games[g][1][-1] > c
                                     else "under") for g, d, c in line],
                                   "game_pk long, game_date date, close_ou double, total_runs int, result string")
    found = walkforward.inplay_over_probability(current, totals).collect()
    assert len(found) == 90 * 18
    for r in found:
        month, own, close = games[r.game_pk]
        at = 2 * r.inning - 1 - (r.half == "Top")
        earlier = [g for g in games.values() if g[0] < month]
        assert r.runs_so_far == own[at]
        if not earlier:
            assert r.p_over is None
            continue
        decided = [g[1][-1] > g[2] for g in earlier if g[1][-1] != g[2]]
        to_come = [g[1][-1] - g[1][at] for g in earlier]
        more, fewer = sum(n > close - own[at] for n in to_come), sum(n < close - own[at] for n in to_come)
        want = 1 if own[at] > close else (more + 5 * sum(decided) / len(decided)) / (more + fewer + 5)
        assert r.p_over == pytest.approx(want)
