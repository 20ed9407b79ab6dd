"""Approximate queries, checked by brute force against their stated error:
rank bounds for the quantiles, relative error for distinct counts."""

from __future__ import annotations

import pytest

import oracle
from pitchframe.operators import trailing
from pitchframe.operators.versions import CURRENT_PITCHES_CTE
from pitchframe.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def rank_ok(n: str, q: float) -> str:
    """SQL: the checked value sits at a position within 0.01 * n + 1 of
    ceil(q * n), given ``lt`` and ``le``, the counts of group values below
    and up to it."""
    t = f"ceil({q} * {n})"
    b = f"(0.01 * {n} + 1)"
    return f"(le > lt AND lt + 1 <= {t} + {b} AND le >= {t} - {b})"


@pytest.mark.parametrize("folder", FOLDERS)
def test_trailing_median_rank_bound(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = oracle.duck(tables)
    con.register("approx", jobs.approx_pitcher_trailing_xba(spark, tables).toPandas())
    sql = f"""WITH {trailing._form_ctes()},
    w AS (SELECT s.game_pk, s.side, c.estimated_ba_using_speedangle AS x
          FROM st s JOIN cur c ON c.pitcher = s.pitcher
           AND c.game_date BETWEEN s.game_date - 28 AND s.game_date - 1
          WHERE c.estimated_ba_using_speedangle IS NOT NULL),
    chk AS (SELECT a.game_pk, a.side, any_value(a.n_xba) AS n_xba,
                   any_value(a.xba_28d_approx) AS v, count(w.x) AS n,
                   count(w.x) FILTER (WHERE w.x < a.xba_28d_approx) AS lt,
                   count(w.x) FILTER (WHERE w.x <= a.xba_28d_approx) AS le
            FROM approx a LEFT JOIN w USING (game_pk, side) GROUP BY a.game_pk, a.side)
    SELECT * FROM chk WHERE NOT ((n = 0 AND n_xba = 0 AND v IS NULL)
                                 OR (n = n_xba AND v IS NOT NULL AND {rank_ok('n', 0.5)}))"""
    assert con.sql(sql).fetchall() == []
    starters = con.sql(f"WITH {trailing._form_ctes()} SELECT count(*) FROM st").fetchall()[0][0]
    assert con.sql("SELECT count(*) FROM approx").fetchall()[0][0] == starters


@pytest.mark.parametrize("folder", FOLDERS)
def test_pfx_z_quantile_rank_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = oracle.duck(tables)
    con.register("approx", jobs.pfx_z_quantiles(spark, tables).toPandas())
    for col, q in [("p10", 0.1), ("p50", 0.5), ("p90", 0.9)]:
        sql = f"""WITH {CURRENT_PITCHES_CTE},
        g AS (SELECT pitcher, pitch_type, pfx_z FROM cur
              WHERE pitch_type IS NOT NULL AND pfx_z IS NOT NULL),
        chk AS (SELECT a.pitcher, a.pitch_type, any_value(a.n) AS n_out, count(g.pfx_z) AS n,
                       count(g.pfx_z) FILTER (WHERE g.pfx_z < a.{col}) AS lt,
                       count(g.pfx_z) FILTER (WHERE g.pfx_z <= a.{col}) AS le
                FROM approx a JOIN g USING (pitcher, pitch_type)
                GROUP BY a.pitcher, a.pitch_type)
        SELECT * FROM chk WHERE NOT (n = n_out AND {rank_ok('n', q)})"""
        assert con.sql(sql).fetchall() == [], col
    groups = con.sql(f"""WITH {CURRENT_PITCHES_CTE}
        SELECT count(*) FROM (SELECT DISTINCT pitcher, pitch_type FROM cur
                              WHERE pitch_type IS NOT NULL AND pfx_z IS NOT NULL)""").fetchall()[0][0]
    assert con.sql("SELECT count(*) FROM approx").fetchall()[0][0] == groups


@pytest.mark.parametrize("folder", FOLDERS)
def test_batters_faced_relative_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = oracle.duck(tables)
    con.register("approx", jobs.approx_batters_faced(spark, tables).toPandas())
    rows = con.sql(f"""WITH {CURRENT_PITCHES_CTE},
        ex AS (SELECT year(game_date) AS season, pitcher, count(*) AS pitches,
                      count(DISTINCT batter) AS batters FROM cur GROUP BY ALL)
        SELECT ex.pitches, a.pitches, ex.batters, a.approx_batters
        FROM ex FULL JOIN approx a USING (season, pitcher)""").fetchall()
    assert rows
    assert all(r[0] == r[1] for r in rows)
    errors = [abs(r[3] - r[2]) / r[2] for r in rows]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", FOLDERS)
def test_form_windows_rank_bound(spark, data_root, folder):
    """Every starter and batter, each window against all its values."""
    tables = f"{data_root}/{folder}"
    con = oracle.duck(tables)
    con.register("approx", jobs.trailing_form_windows(spark, tables).toPandas())
    con.sql(f"""CREATE TABLE players AS WITH {trailing._form_ctes()}
    SELECT game_pk, game_date, side, 'pitcher' AS role, pitcher AS player FROM st
    UNION ALL SELECT game_pk, game_date, side, 'batter', batter FROM lu""")
    con.sql(f"""CREATE TABLE vals AS WITH {CURRENT_PITCHES_CTE}
    SELECT unnest(['pitcher', 'batter']) AS role, unnest([pitcher, batter]) AS player, game_date,
           estimated_ba_using_speedangle AS x FROM cur WHERE estimated_ba_using_speedangle IS NOT NULL""")
    sql = f"""WITH p AS (SELECT *, unnest([7, 28, 365]) AS days FROM players),
    a AS (SELECT p.*, approx.n_xba, approx.xba AS v, approx.game_pk IS NOT NULL AS found
          FROM p LEFT JOIN approx USING (game_pk, side, role, player, days)),
    chk AS (SELECT a.game_pk, a.side, a.role, a.player, days, n_xba, v, found, count(x) AS n,
                   count(x) FILTER (WHERE x < v) AS lt, count(x) FILTER (WHERE x <= v) AS le
            FROM a LEFT JOIN vals ON vals.role = a.role AND vals.player = a.player
                 AND vals.game_date BETWEEN a.game_date - days AND a.game_date - 1 GROUP BY ALL)
    SELECT * FROM chk WHERE NOT found OR NOT ((n = 0 AND n_xba = 0 AND v IS NULL)
                                              OR (n = n_xba AND v IS NOT NULL AND {rank_ok('n', 0.5)}))"""
    assert con.sql(sql).fetchall() == []
    assert con.sql("SELECT count(*) FROM approx").fetchall() == con.sql("SELECT 3 * count(*) FROM players").fetchall()
