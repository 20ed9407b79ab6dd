"""Jobs: each reads the landed tables from ``tables_dir`` and returns the
result DataFrame of one report. They take ``(spark, tables_dir)`` plus
keyword parameters, so a scheduler can run any of them by name; nothing is
collected except single default parameters.

Reports choose the latest version of every pitch from the landed rows. Where
``tables_dir`` also has the table ``current_pitches``, which
:func:`pitchframe.plans.stored.merge_pitch_versions` keeps there when the folder is its
store, they read that table instead: no version is chosen again, and a report on some
days reads only these days. It is as new as its last merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.columns import XBA, batting_team
from pitchframe.operators import (batting, edges, games, lines, lookahead, matchups, opponents, players, pregame, run_values, scans,
                                  seasons, sketches, totals, trailing, training, validation, walkforward)
from pitchframe.operators.games import HEADER_COLUMNS
from pitchframe.operators.versions import current_pitches
from pitchframe.operators.versions import drop_deprecated_columns as without_deprecated
from pitchframe.plans import stored
from pitchframe.session import materialize, scratch_path
from pitchframe.streaming import alerts, live
from pitchframe.sources.tables import PITCH_KEY, read_pitches, read_table, table_path, typed_times

# Columns the game-level feature plan needs from each current pitch.
FEATURE_INPUT = ["game_pk", "game_date", "home_team", "away_team", "inning", "inning_topbot",
                 "at_bat_number", "pitch_number", "batter", "pitcher", XBA]

DEFAULT_NAME_LAST = "Varnavekström"
DEFAULT_NAME_FIRST = "Quill"


def _pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pitches(spark, tables_dir)


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows to take current pitches from: the stored ``current_pitches`` when
    ``tables_dir`` has that table, else every landed row."""
    kept = stored.current_versions(spark, tables_dir)
    return _pitches(spark, tables_dir) if kept is None else kept


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_pitches(_versions(spark, tables_dir))


def _feature_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pitches projected to the feature columns, computed once and
    checkpointed: the feature plan reads them in six branches."""
    return materialize(current_pitches(_versions(spark, tables_dir).select(
        *FEATURE_INPUT, "updated_at")).drop("updated_at"))


def _register(spark, tables_dir):
    return read_table(spark, tables_dir, "player_register")


def _stints(spark, tables_dir):
    return read_table(spark, tables_dir, "batting_stints")


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "betting_lines")


def _team_day(spark, tables_dir, team, day):
    """The given team and day; by default those of the latest game, and a team
    and day without one when there is no pitch."""
    if team is None or day is None:
        t, d = scans.latest_game_team_day(_versions(spark, tables_dir))
        team = (t or "") if team is None else team
        day = (d or dt.date(1970, 1, 1)) if day is None else day
    return team, day


# --- games and features ---------------------------------------------------

def game_headers(spark, tables_dir):
    return games.game_headers(_pitches(spark, tables_dir))


def team_opponents(spark, tables_dir):
    return games.team_opponents(_pitches(spark, tables_dir))


def starting_pitchers(spark, tables_dir):
    return games.starting_pitchers(_current(spark, tables_dir))


def game_lineups(spark, tables_dir):
    return games.game_lineups(_pitches(spark, tables_dir))


def game_results(spark, tables_dir):
    return games.game_results(_current(spark, tables_dir))


def pitcher_trailing_xba(spark, tables_dir):
    return trailing.pitcher_trailing_xba(_feature_input(spark, tables_dir))


def batter_trailing_form(spark, tables_dir):
    cur = _feature_input(spark, tables_dir)
    return trailing.batter_trailing_form(cur, cur)


def top_batters_by_pa(spark, tables_dir):
    cur = _feature_input(spark, tables_dir)
    return trailing.top_batters_by_pa(trailing.batter_trailing_form(cur, cur))


def lineup_slot_ranks(spark, tables_dir):
    cur = _feature_input(spark, tables_dir)
    return trailing.lineup_slot_ranks(trailing.batter_trailing_form(cur, cur))


def game_features(spark, tables_dir):
    return trailing.game_features(_feature_input(spark, tables_dir))


def game_features_per_game(spark, tables_dir):
    return trailing.game_features_per_game(_feature_input(spark, tables_dir))


def team_day_features(spark, tables_dir, team=None, day=None):
    """Feature rows of one team's games on one day.

    Only the target day and the window before it are read (both date bounds
    are literals that reach the scan), the day's rows are cut to the team's
    games before versions are chosen (the teams of a game are the same in
    every version), and history keeps only the day's starting pitchers and
    batters. Their IDs, a few dozen for one team-day, become an ``isin`` filter
    that reaches the scan, so a busy reliever's window is never read into a
    shuffle."""
    team, day = _team_day(spark, tables_dir, team, day)
    raw = _versions(spark, tables_dir).select(*FEATURE_INPUT, "updated_at")
    plays = (F.col("home_team") == team) | (F.col("away_team") == team)
    targets = current_pitches(scans.in_date_range(raw, day, day).where(plays)).drop("updated_at")
    pitchers = [r["pitcher"] for r in games.starting_pitchers(targets).select("pitcher").distinct().collect()]
    batters = [r["batter"] for r in targets.select("batter").distinct().collect()]
    first = F.date_sub(F.lit(day).cast("date"), trailing.WINDOW_DAYS)
    last = F.date_sub(F.lit(day).cast("date"), 1)
    window = raw.where(F.col("game_date").between(first, last)
                       & (F.col("pitcher").isin(sorted(pitchers)) | F.col("batter").isin(sorted(batters))))
    return trailing.game_features(targets, current_pitches(window).drop("updated_at"))


def approx_pitcher_trailing_xba(spark, tables_dir):
    return sketches.approx_pitcher_trailing_xba(_feature_input(spark, tables_dir))


# --- batting lines ---------------------------------------------------------

def batter_daily_line(spark, tables_dir):
    return batting.batter_daily_line(_current(spark, tables_dir))


def batter_daily_table(spark, tables_dir):
    return batting.batter_daily_table(_current(spark, tables_dir), _register(spark, tables_dir),
                                      _stints(spark, tables_dir))


def batted_ball_quality(spark, tables_dir):
    return batting.batted_ball_quality(_current(spark, tables_dir))


def batter_season_metrics(spark, tables_dir):
    return batting.batter_season_metrics(_current(spark, tables_dir))


def opponent_adjusted_xba(spark, tables_dir):
    return opponents.opponent_adjusted_xba(_feature_input(spark, tables_dir))


def pitch_run_values(spark, tables_dir):
    pitches = _versions(spark, tables_dir).select(*run_values.INPUTS, "updated_at")
    return run_values.pitch_run_values(current_pitches(pitches))


# --- scans -----------------------------------------------------------------

def scan_pitches_range(spark, tables_dir, start=None, end=None):
    return scans.scan_pitches_range(_versions(spark, tables_dir), start, end)


def scan_team_day(spark, tables_dir, team=None, day=None):
    team, day = _team_day(spark, tables_dir, team, day)
    return scans.scan_team_day(_versions(spark, tables_dir), team, day)


def scan_pitcher_range(spark, tables_dir, pitchers=scans.DEFAULT_PITCHERS, start=None, end=None):
    return scans.scan_pitcher_range(_versions(spark, tables_dir), pitchers, start, end)


def scan_batter_range(spark, tables_dir, batters=None, start=None, end=None):
    pitches = _versions(spark, tables_dir)
    if batters is None:
        b = scans.busiest_batter(pitches)
        batters = [] if b is None else [b]
    return scans.scan_batter_range(pitches, batters, start, end)


def drop_deprecated_columns(spark, tables_dir):
    return without_deprecated(_current(spark, tables_dir))


# --- players ---------------------------------------------------------------

def clean_register(spark, tables_dir):
    return players.clean_register(_register(spark, tables_dir))


def lookup_player(spark, tables_dir, name_last=DEFAULT_NAME_LAST, name_first=DEFAULT_NAME_FIRST):
    return players.lookup_player(_register(spark, tables_dir), name_last, name_first)


def resolve_names(spark, tables_dir):
    return players.resolve_names(_register(spark, tables_dir))


def crosswalk_ids(spark, tables_dir):
    return players.crosswalk_ids(_stints(spark, tables_dir), _register(spark, tables_dir))


def season_team_stints(spark, tables_dir):
    return players.season_team_stints(_stints(spark, tables_dir), _pitches(spark, tables_dir))


def multi_stint_batters(spark, tables_dir):
    return players.multi_stint_batters(_stints(spark, tables_dir))


def player_identity_clusters(spark, tables_dir):
    return players.player_identity_clusters(_register(spark, tables_dir))


# --- matchups --------------------------------------------------------------

def pitch_outcome_counts(spark, tables_dir):
    return matchups.pitch_outcome_counts(_current(spark, tables_dir))


def pitch_outcome_levels(spark, tables_dir):
    return matchups.pitch_outcome_levels(_current(spark, tables_dir))


def matchup_pitch_counts(spark, tables_dir):
    return matchups.matchup_pitch_counts(_current(spark, tables_dir))


def matchup_plate_appearances(spark, tables_dir):
    return matchups.matchup_plate_appearances(_current(spark, tables_dir))


def matchup_event_counts(spark, tables_dir):
    return matchups.matchup_event_counts(_current(spark, tables_dir))


def matchup_event_shares(spark, tables_dir):
    return matchups.matchup_event_shares(_current(spark, tables_dir))


def pitcher_strikeout_rates(spark, tables_dir):
    return matchups.pitcher_strikeout_rates(_current(spark, tables_dir))


def top_matchups_by_pitches(spark, tables_dir):
    return matchups.top_matchups_by_pitches(_current(spark, tables_dir))


def pfx_z_histogram(spark, tables_dir):
    return matchups.pfx_z_histogram(_current(spark, tables_dir))


def event_codes(spark, tables_dir):
    return matchups.event_codes(_pitches(spark, tables_dir))


def pitch_description_splits(spark, tables_dir):
    return matchups.pitch_description_splits(_current(spark, tables_dir))


def pitcher_matchup_report(spark, tables_dir, name_last=DEFAULT_NAME_LAST,
                           name_first=DEFAULT_NAME_FIRST, start=None, end=None):
    """From a pitcher's name to the share of each result against each batter:
    resolve the name to MLB IDs (namesakes all count), scan their current
    pitches in the date range without the retired columns, and divide each
    result's count by the matchup's plate appearances. The people of one name
    are few, so their IDs are literals that reach the scan."""
    ids = (players.lookup_player(_register(spark, tables_dir), name_last, name_first)
           .where(players.valid_mlbam()).select("key_mlbam").distinct().collect())
    theirs = scans.scan_pitcher_range(_versions(spark, tables_dir), sorted(r[0] for r in ids), start, end)
    return matchups.matchup_event_shares(without_deprecated(theirs))


# --- seasons ---------------------------------------------------------------

def season_batting(spark, tables_dir, qual=seasons.QUALIFYING_PA):
    return seasons.season_batting(_current(spark, tables_dir), _register(spark, tables_dir), qual)


def season_pitching(spark, tables_dir, first_season=None, last_season=None):
    start = None if first_season is None else dt.date(first_season, 1, 1)
    end = None if last_season is None else dt.date(last_season, 12, 31)
    return seasons.season_pitching(scans.scan_pitches_range(_versions(spark, tables_dir), start, end))


def season_pitching_splits(spark, tables_dir, first_season=None, last_season=None):
    start = None if first_season is None else dt.date(first_season, 1, 1)
    end = None if last_season is None else dt.date(last_season, 12, 31)
    return seasons.season_pitching_splits(scans.scan_pitches_range(_versions(spark, tables_dir), start, end))


def park_run_factors(spark, tables_dir):
    return seasons.park_run_factors(_current(spark, tables_dir))


def team_game_logs(spark, tables_dir):
    return seasons.team_game_logs(_current(spark, tables_dir))


def schedule_and_record(spark, tables_dir):
    return seasons.schedule_and_record(_current(spark, tables_dir))


def standings(spark, tables_dir):
    return seasons.standings(_current(spark, tables_dir))


def season_teams(spark, tables_dir):
    return seasons.season_teams(_pitches(spark, tables_dir))


def _team_season(spark, tables_dir, team, day):
    """Current pitches at bat for ``team`` from the first of the year of ``day``
    to the day before it. Versions of a pitch share its date and teams, so both
    filters run before versions are chosen, and the dates prune the scan."""
    day = dt.date.fromisoformat(str(day)[:10])
    raw = scans.in_date_range(_versions(spark, tables_dir), dt.date(day.year, 1, 1), day - dt.timedelta(days=1))
    return current_pitches(raw.where(batting_team() == team))


def team_qualified_batters(spark, tables_dir, team=None, day=None,
                           qual=seasons.ROSTER_QUALIFYING_PA):
    team, day = _team_day(spark, tables_dir, team, day)
    return seasons.team_qualified_batters(_team_season(spark, tables_dir, team, day),
                                          _register(spark, tables_dir), qual)


def team_roster_pitches(spark, tables_dir, team=None, day=None,
                        qual=seasons.ROSTER_QUALIFYING_PA):
    """All columns are read for the one day only; the season behind it is read
    for the team, with the few columns that count plate appearances."""
    team, day = _team_day(spark, tables_dir, team, day)
    today = scans.scan_pitches_range(_versions(spark, tables_dir), day, day)
    return seasons.team_roster_pitches(today, _team_season(spark, tables_dir, team, day), qual)


# --- betting lines -----------------------------------------------------------

def game_totals_vs_line(spark, tables_dir):
    return lines.game_totals_vs_line(_current(spark, tables_dir), _lines(spark, tables_dir))


def game_features_with_lines(spark, tables_dir):
    features = trailing.game_features(_feature_input(spark, tables_dir))
    return lines.game_features_with_lines(features, _lines(spark, tables_dir))


def over_under_rates(spark, tables_dir):
    return lines.over_under_rates(_current(spark, tables_dir), _lines(spark, tables_dir))


def line_game_keys(spark, tables_dir):
    return lines.line_game_keys(_lines(spark, tables_dir), _current(spark, tables_dir))


def feature_relevance(spark, tables_dir):
    totals_vs_line = lines.game_totals_vs_line(_current(spark, tables_dir), _lines(spark, tables_dir))
    return totals.feature_relevance(trailing.game_features(_feature_input(spark, tables_dir)), totals_vs_line)


def training_set(spark, tables_dir):
    columns = [*FEATURE_INPUT, "post_home_score", "post_away_score"]
    current = materialize(current_pitches(_versions(spark, tables_dir).select(*columns, "updated_at")).drop("updated_at"))
    games = training.training_set(trailing.game_features(current), current, _lines(spark, tables_dir))
    return stored.write_training_set(spark, games, _store(spark, "training"))


def over_under_backtest(spark, tables_dir):
    return walkforward.over_under_backtest(training_set(spark, tables_dir))


def inplay_over_probability(spark, tables_dir):
    columns = [*HEADER_COLUMNS, *PITCH_KEY[1:], "inning", "inning_topbot", "post_home_score", "post_away_score"]
    current = materialize(current_pitches(_versions(spark, tables_dir).select(*columns, "updated_at")))
    totals_vs_line = lines.game_totals_vs_line(current, _lines(spark, tables_dir))
    return walkforward.inplay_over_probability(current, materialize(totals_vs_line))


def over_under_edges(spark, tables_dir):
    columns = [*FEATURE_INPUT, "post_home_score", "post_away_score"]
    current = materialize(current_pitches(_versions(spark, tables_dir).select(*columns, "updated_at")).drop("updated_at"))
    totals_vs_line = lines.game_totals_vs_line(current, _lines(spark, tables_dir))
    return edges.over_under_edges(current, totals_vs_line)


def feature_lookahead_audit(spark, tables_dir):
    return lookahead.feature_lookahead_audit(_pitches(spark, tables_dir).select(*FEATURE_INPUT, "updated_at"),
                                             typed_times(read_table(spark, tables_dir, "pitch_deliveries")))


def pregame_features(spark, tables_dir):
    columns = [*FEATURE_INPUT, "player_name", "p_throws"]
    current = materialize(current_pitches(_versions(spark, tables_dir).select(*columns, "updated_at")).drop("updated_at"))
    return pregame.pregame_features(current, _lines(spark, tables_dir))


# --- sketches ----------------------------------------------------------------

def trailing_form_windows(spark, tables_dir):
    return sketches.trailing_form_windows(_feature_input(spark, tables_dir))


def approx_batters_faced(spark, tables_dir):
    return sketches.approx_batters_faced(_current(spark, tables_dir))


def pfx_z_quantiles(spark, tables_dir):
    return sketches.pfx_z_quantiles(_current(spark, tables_dir))


# --- stored tables -------------------------------------------------------------
# Each of these writes below a new folder under the shared checkpoint folder,
# which goes when the process ends, and returns the stored table read back.
# Production flows call pitchframe.plans.stored with a store folder of their own.

def _store(spark, job):
    return scratch_path(spark, f"store-{job}")


def land_pitches(spark, tables_dir):
    return stored.land_pitches(spark, table_path(tables_dir, "pitches"), _store(spark, "land"))


def pitch_quarantine(spark, tables_dir):
    store = _store(spark, "land")
    stored.land_pitches(spark, table_path(tables_dir, "pitches"), store)
    return stored.pitch_quarantine(spark, store)


def game_feed_gaps(spark, tables_dir):
    return validation.game_feed_gaps(_pitches(spark, tables_dir))


def merge_pitch_versions(spark, tables_dir):
    return stored.merge_pitch_versions(spark, table_path(tables_dir, "pitches"), _store(spark, "versions"))


def append_game_features(spark, tables_dir, first=None, last=None):
    raw = _versions(spark, tables_dir).select(*FEATURE_INPUT, "updated_at")
    return stored.append_game_features(spark, raw, _store(spark, "features"), first, last)


def load_player_register(spark, tables_dir):
    return stored.load_player_register(spark, _register(spark, tables_dir),
                                       _store(spark, "register"))


def refresh_batter_daily(spark, tables_dir):
    return stored.refresh_batter_daily(spark, table_path(tables_dir, "pitches"), _store(spark, "batter-daily"),
                                       _register(spark, tables_dir), _stints(spark, tables_dir))


def ingest_odds(spark, tables_dir):
    return stored.ingest_odds(spark, _lines(spark, tables_dir), _store(spark, "odds"))


# --- live views ------------------------------------------------------------------
# The pitch table of ``tables_dir`` read as a stream until every file present
# is processed; the view's table is returned.

def live_batter_daily(spark, tables_dir):
    return live.run_view(spark, "batter_daily", table_path(tables_dir, "pitches"), _store(spark, "live"))


def live_game_scores(spark, tables_dir):
    return live.run_view(spark, "game_scores", table_path(tables_dir, "pitches"), _store(spark, "live"))


def live_pitcher_counts(spark, tables_dir):
    return live.run_view(spark, "pitcher_counts", table_path(tables_dir, "pitches"), _store(spark, "live"))


def live_over_alerts(spark, tables_dir):
    """The delivery log of ``tables_dir`` read as a stream."""
    pitches = _pitches(spark, tables_dir)
    totals_vs_line = lines.game_totals_vs_line(current_pitches(pitches), _lines(spark, tables_dir))
    return alerts.run_alerts(spark, table_path(tables_dir, "pitch_deliveries"), _store(spark, "alerts"), pitches,
                             totals_vs_line.select("game_pk", "close_ou"))


# --- model -------------------------------------------------------------------------

def over_under_model(spark, tables_dir):
    """Over probability of every game with a decided closing line, from a
    model fit on the earlier games; ``split`` tells training from held-out."""
    features = trailing.game_features(_feature_input(spark, tables_dir))
    with_lines = lines.game_features_with_lines(features, _lines(spark, tables_dir))
    outcomes = lines.game_totals_vs_line(_current(spark, tables_dir), _lines(spark, tables_dir))
    return totals.over_under_model(with_lines, outcomes)
