"""Which versions of a pitch were known, and when."""

from __future__ import annotations

import datetime as dt

from pitchframe.operators.lookahead import known_versions


def at(hour: int) -> dt.datetime:
    return dt.datetime(2018, 4, 1, hour)


def test_known_versions_shuffle_games_once(spark):
    """Made-up versions of two pitches: one is never delivered, one arrives after its
    correction, and the latest of the second pitch is not delivered either."""
    key = "game_pk long, at_bat_number int, pitch_number int, updated_at timestamp"
    pitches = spark.createDataFrame([(1, 1, 1, at(h), h) for h in (1, 2, 3, 4, 4)] + [(1, 1, 2, at(1), 5), (1, 1, 2, at(2), 6)], key + ", batter long")
    deliveries = spark.createDataFrame([(1, 1, 1, at(1), at(5)), (1, 1, 1, at(4), at(6)), (1, 1, 1, at(4), at(9)),
                                        (1, 1, 1, at(3), at(7)), (1, 1, 2, at(1), at(8))], key + ", published_at timestamp")
    got = known_versions(pitches, deliveries)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    rows = {(r.pitch_number, r.batter): (r.final, r.known_from, r.known_to if r.known_from else None) for r in got.collect()}
    assert rows == {(1, 1): (False, at(5), at(6)), (1, 4): (True, at(6), None), (2, 5): (False, at(8), None), (2, 6): (True, None, None)}
