"""Hand-made edge cases for the semantic rules: missing IDs, missing events,
missing xBA, rank ties, starter order, name splitting, strikeout rates,
keyed appends, empty days, tie rounding, window bounds and retired columns.
All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchframe.functions.columns import rounded_ratio
from pitchframe.operators import batting, games, lines, matchups, players, trailing, versions
from pitchframe.sources.storage import append_keyed
from pitchframe.sources.tables import (PITCH_COLUMNS, PITCH_SCHEMA, REGISTER_SCHEMA,
                                       typed_pitch_columns)

DAY = dt.date(2018, 5, 13)
STAMP = dt.datetime(2018, 5, 14, 12, 0, 0)


def pitches(spark, rows):
    """Pitch rows from partial dicts; unspecified columns take plain values."""
    base = {"game_pk": 1, "game_date": DAY, "batter": 100, "pitcher": 7, "at_bat_number": 1,
            "pitch_number": 1, "inning": 1, "inning_topbot": "Top", "home_team": "HOM",
            "away_team": "AWY", "updated_at": STAMP, "game_year": 2018, "balls": 0,
            "strikes": 0, "outs_when_up": 0, "home_score": 0, "away_score": 0,
            "post_home_score": 0, "post_away_score": 0, "game_type": "R", "stand": "R",
            "p_throws": "R", "player_name": "Made, Up"}
    full = [{**base, **r} for r in rows]
    df = spark.createDataFrame([tuple(r.get(c) for c in PITCH_COLUMNS) for r in full], PITCH_SCHEMA)
    return typed_pitch_columns(df)


def test_register_keeps_missing_second_id(spark):
    rows = [(1, 10), (-1, 11), (2, -1), (None, 12), (3, None)]
    reg = spark.createDataFrame(
        [(f"p{i}", m, None, None, f, "Made", "Up", None, None) for i, (m, f) in enumerate(rows)],
        REGISTER_SCHEMA)
    kept = sorted(r["key_mlbam"] for r in players.clean_register(reg).collect())
    assert kept == [1, 3]


def test_missing_events_are_not_counted_but_listed(spark):
    df = pitches(spark, [{"pitch_number": 1, "events": None}, {"pitch_number": 2, "events": None},
                         {"pitch_number": 3, "events": "single"}])
    counts = matchups.matchup_event_counts(df).collect()
    assert [(r["events"], r["count"]) for r in counts] == [("single", 1)]
    assert matchups.event_codes(df).count() == 2


def test_no_xba_gives_zero_daily_median(spark):
    df = pitches(spark, [{"pitch_number": 1}, {"pitch_number": 2}])
    row = batting.batter_daily_line(df).first()
    assert row["estimated_ba_using_speedangle"] == 0.0 and row["at_bats"] == 1


def test_trailing_median_over_pitches_not_days(spark):
    day1, day2 = DAY - dt.timedelta(days=3), DAY - dt.timedelta(days=2)
    hist = pitches(spark, [
        {"game_pk": 10, "game_date": day1, "pitch_number": 1, "estimated_ba_using_speedangle": 0.1},
        {"game_pk": 10, "game_date": day1, "pitch_number": 2, "estimated_ba_using_speedangle": 0.2},
        {"game_pk": 10, "game_date": day1, "pitch_number": 3, "estimated_ba_using_speedangle": 0.3},
        {"game_pk": 11, "game_date": day2, "pitch_number": 1, "estimated_ba_using_speedangle": 0.9},
        {"game_pk": 12, "game_date": DAY, "pitch_number": 1}])
    got = trailing.pitcher_trailing_xba(hist.where(F.col("game_pk") == 12), hist).first()
    assert abs(got["xba_28d"] - 0.25) < 1e-12 and got["n_xba"] == 4


def _form(spark, pas):
    return spark.createDataFrame(
        [(1, "home", 100 + i, pa, 0.2) for i, pa in enumerate(pas)],
        "game_pk long, side string, batter long, pa_28d long, xba_28d double")


def test_average_rank_ties(spark):
    assert trailing.top_batters_by_pa(_form(spark, [20, 19, 18, 17, 16, 15, 14, 13, 5, 5, 1])).count() == 10
    assert trailing.top_batters_by_pa(_form(spark, [20, 19, 18, 17, 16, 15, 14, 13, 5, 5, 5])).count() == 8
    assert trailing.top_batters_by_pa(_form(spark, [4] * 18)).count() == 18
    assert trailing.top_batters_by_pa(_form(spark, [4] * 19)).count() == 0


def test_starter_is_earliest_pitch_not_first_row(spark):
    df = pitches(spark, [{"pitcher": 8, "at_bat_number": 5}, {"pitcher": 7, "at_bat_number": 1}])
    row = games.starting_pitchers(df).where(F.col("side") == "home").first()
    assert row["pitcher"] == 7


def test_names_split_on_single_spaces(spark):
    df = spark.createDataFrame([("Ana Ruiz Jr.",), ("Ana De Leon",), ("Ana",)], "n string")
    _, last = players.split_full_name(F.col("n"))
    got = [r["last"] for r in df.select(last.alias("last")).collect()]
    assert got == ["Ruiz", "De", None]


def test_strikeout_rates_and_shares(spark):
    events = ["strikeout", "strikeout", "single", "walk"]
    df = pitches(spark, [{"at_bat_number": i + 1, "events": e} for i, e in enumerate(events)])
    shares = {r["events"]: r["Pct"] for r in matchups.matchup_event_shares(df).collect()}
    assert shares == {"strikeout": 0.5, "single": 0.25, "walk": 0.25}
    rates = matchups.pitcher_strikeout_rates(df).first()
    assert rates["k_rate"] == 0.5 and rates["k_rate_event_weighted"] == 0.167


def test_keyed_append(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    path = tempfile.mkdtemp(prefix="keyed-") + "/t"
    append_keyed(spark, spark.createDataFrame([(1, "a"), (2, "b")], schema), path, ["k"], ["v"], schema)
    second = spark.createDataFrame([(2, "x"), (3, "c"), (3, "d"), (None, "n")], schema)
    got = sorted(tuple(r) for r in append_keyed(spark, second, path, ["k"], ["v"], schema).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_missing_history_gives_null_feature(spark):
    df = pitches(spark, [{}, {"inning_topbot": "Bot", "pitcher": 9, "batter": 200}])
    row = trailing.game_features(df).first()
    assert row["game_pk"] == 1 and row["homeP_xBA_4weeks"] is None


def test_rounding_ties_to_even(spark):
    df = spark.createDataFrame([(1, 16), (203, 400), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.062, 0.508, None]


def test_rank_ties_after_rounding_go_to_lower_batter(spark):
    form = spark.createDataFrame(
        [(1, "home", 9, 3, (0.1 + 0.2) / 2), (1, "home", 5, 3, 0.15)],
        "game_pk long, side string, batter long, pa_28d long, xba_28d double")
    first = trailing.lineup_slot_ranks(form).where(F.col("rank") == 1).first()
    assert first["batter"] == 5


def test_window_bounds(spark):
    hist = pitches(spark, [
        {"game_pk": 20 + i, "game_date": d, "estimated_ba_using_speedangle": 0.5}
        for i, d in enumerate([dt.date(2018, 4, 14), dt.date(2018, 4, 15), dt.date(2018, 5, 12),
                               dt.date(2018, 5, 13)])])
    target = hist.where(F.col("game_date") == DAY)
    row = trailing.pitcher_trailing_xba(target, hist).first()
    assert row["n_xba"] == 2


def test_retired_columns_by_name(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "spin_dir double, spin_rate_deprecated double")
    assert versions.drop_deprecated_columns(df).columns == ["spin_dir"]


def test_doubleheader_plate_appearances(spark):
    df = pitches(spark, [{"game_pk": 1, "at_bat_number": 1}, {"game_pk": 2, "at_bat_number": 1}])
    assert batting.batter_daily_line(df).first()["at_bats"] == 1
    assert batting.batter_daily_line(df, per_game=True).first()["at_bats"] == 2
    assert matchups.matchup_plate_appearances(df).first()["pa"] == 1
    assert matchups.matchup_plate_appearances(df, per_game=True).first()["pa"] == 2
    later = pitches(spark, [{"game_pk": 3, "game_date": DAY + dt.timedelta(days=1)}])
    both = df.unionByName(later)
    targets = both.where(F.col("game_pk") == 3)
    default = trailing.batter_trailing_form(targets, both).first()["pa_28d"]
    split = trailing.batter_trailing_form(targets, both, per_game=True).first()["pa_28d"]
    assert (default, split) == (1, 2)


def test_odds_files_of_both_layouts(spark, tmp_path):
    """Made-up exports: columns in any order, the season in the file's name."""
    (tmp_path / "odds 2019.csv").write_text(
        'Date,Rot,VH,Team,Pitcher,Open,Close,OpenTotal,CloseTotal\n'
        '401,901,V,abc ,"DE ""X"", É-L",-110,120,8.5,9\n401,902,H,XYZ,,100,-105,,\n')
    (tmp_path / "odds 2020.csv").write_text(
        "Rot,Date,VH,Team,Pitcher,CloseOU,OpenOU,Open,Close\n901,1001,V,ABC, SMITH-R,7.5,7,1,2\n901,1001,V,ABC, SMITH-R,7.5,7,1,2\n")
    found = lines.ingest_odds(lines.read_odds_exports(spark, str(tmp_path))).orderBy("season", "Rot").collect()
    assert [tuple(r) for r in found] == [
        (2019, dt.date(2019, 4, 1), 901, "V", "ABC", 'DE "X", É-L', -110, 120, 8.5, 9.0),
        (2019, dt.date(2019, 4, 1), 902, "H", "XYZ", None, 100, -105, None, None),
        (2020, dt.date(2020, 10, 1), 901, "V", "ABC", " SMITH-R", 1, 2, 7.0, 7.5)]


def test_names_match_in_any_case(spark):
    """Made-up names: letters without a capital, and white space of all kinds."""
    register = spark.createDataFrame([("a", 1, "Großmann\u00a0", "\tŞule")],
                                     "key_person string, key_mlbam long, name_last string, name_first string")
    for last, first in (("GROSSMANN", "ŞULE"), ("großmann", "şule "), (" Grossmann", "Şule")):
        assert players.lookup_player(register, last, first).count() == 1
