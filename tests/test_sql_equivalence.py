"""Each job against its expected-result SQL, on the sf0.01 tables and on the odd tables."""

import os

import pytest

from dugout import jobs
from dugout.plans import analyses_sql as A
from dugout.plans import features_sql as F
from dugout.plans import ingest_sql as I
from sql_compare import assert_same_rows, duck_rows

CASES = {
    "unpack_engagement": (jobs.unpack_engagement, F.UNPACK_ENGAGEMENT_SQL),
    "unpack_rosters": (jobs.unpack_rosters, F.UNPACK_ROSTERS_SQL),
    "season_calendar": (jobs.season_calendar, F.SEASON_CALENDAR_SQL),
    "player_game_stats": (jobs.player_game_stats, F.PLAYER_GAME_STATS_SQL),
    "player_day_stats": (jobs.player_day_stats, F.PLAYER_DAY_STATS_SQL),
    "team_game_results": (jobs.team_game_results, F.TEAM_GAME_RESULTS_SQL),
    "team_day_stats": (jobs.team_day_stats, F.TEAM_DAY_STATS_SQL),
    "in_season_standings": (jobs.in_season_standings, F.IN_SEASON_STANDINGS_SQL),
    "engagement_panel": (jobs.engagement_panel, F.ENGAGEMENT_PANEL_SQL),
    "daily_target_means": (jobs.daily_target_means, A.DAILY_TARGET_MEANS_SQL),
    "monthly_seasonality": (jobs.monthly_seasonality, A.MONTHLY_SEASONALITY_SQL),
    "target_correlation_matrix": (jobs.target_correlation_matrix, A.TARGET_CORRELATION_MATRIX_SQL),
    "player_target_means": (jobs.player_target_means, A.PLAYER_TARGET_MEANS_SQL),
    "gameday_effect": (jobs.gameday_effect, A.GAMEDAY_EFFECT_SQL),
    "engagement_decay": (jobs.engagement_decay, A.ENGAGEMENT_DECAY_SQL),
    "rest_day_counts": (jobs.rest_day_counts, A.REST_DAY_COUNTS_SQL),
    "top_inactive_players": (jobs.top_inactive_players, A.TOP_INACTIVE_PLAYERS_SQL),
    "teams_per_year": (jobs.teams_per_year, A.TEAMS_PER_YEAR_SQL),
    "top_players": (jobs.top_players, A.TOP_PLAYERS_SQL),
    "top_players_position_share": (jobs.top_players_position_share,
                                   A.TOP_PLAYERS_POSITION_SHARE_SQL),
    "top_players_monthly": (jobs.top_players_monthly, A.TOP_PLAYERS_MONTHLY_SQL),
    "position_summary": (jobs.position_summary, A.POSITION_SUMMARY_SQL),
    "demographic_profiles": (jobs.demographic_profiles, A.DEMOGRAPHIC_PROFILES_SQL),
    "team_season_summary": (jobs.team_season_summary, A.TEAM_SEASON_SUMMARY_SQL),
    "team_monthly_means": (jobs.team_monthly_means, A.TEAM_MONTHLY_MEANS_SQL),
    "team_monthly_leaderboard": (jobs.team_monthly_leaderboard, A.TEAM_MONTHLY_LEADERBOARD_SQL),
    "engagement_by_standing": (jobs.engagement_by_standing, A.ENGAGEMENT_BY_STANDING_SQL),
    "team_top10_concentration": (jobs.team_top10_concentration, A.TEAM_TOP10_CONCENTRATION_SQL),
    "engagement_by_game_type": (jobs.engagement_by_game_type, A.ENGAGEMENT_BY_GAME_TYPE_SQL),
    "engagement_by_season_phase": (jobs.engagement_by_season_phase,
                                   A.ENGAGEMENT_BY_SEASON_PHASE_SQL),
    "engagement_by_pitching_score": (jobs.engagement_by_pitching_score,
                                     A.ENGAGEMENT_BY_PITCHING_SCORE_SQL),
    "engagement_by_runs_and_homers": (jobs.engagement_by_runs_and_homers,
                                      A.ENGAGEMENT_BY_RUNS_AND_HOMERS_SQL),
    "engagement_by_team_runs": (jobs.engagement_by_team_runs, A.ENGAGEMENT_BY_TEAM_RUNS_SQL),
    "engagement_by_rbi": (jobs.engagement_by_rbi, A.ENGAGEMENT_BY_RBI_SQL),
    "engagement_by_strikeouts": (jobs.engagement_by_strikeouts, A.ENGAGEMENT_BY_STRIKEOUTS_SQL),
    "engagement_by_runs_allowed": (jobs.engagement_by_runs_allowed,
                                   A.ENGAGEMENT_BY_RUNS_ALLOWED_SQL),
    "player_baseline_blend": (jobs.player_baseline_blend, A.PLAYER_BASELINE_BLEND_SQL),
    "autocorrelation_by_lag": (jobs.autocorrelation_by_lag, A.AUTOCORRELATION_BY_LAG_SQL),
    "autocorrelation_summary": (jobs.autocorrelation_summary, A.AUTOCORRELATION_SUMMARY_SQL),
    "unpack_games": (jobs.unpack_games, I.UNPACK_GAMES_SQL),
    "unpack_standings": (jobs.unpack_standings, I.UNPACK_STANDINGS_SQL),
    "unpack_team_box_scores": (jobs.unpack_team_box_scores, I.UNPACK_TEAM_BOX_SCORES_SQL),
    "target_pairs": (jobs.target_pairs, I.TARGET_PAIRS_SQL),
    "unpack_player_box_scores": (jobs.unpack_player_box_scores, I.UNPACK_PLAYER_BOX_SCORES_SQL),
    "column_profile": (jobs.column_profile, I.COLUMN_PROFILE_SQL),
    "classify_game_fetches": (jobs.classify_game_fetches, I.CLASSIFY_GAME_FETCHES_SQL),
    "clean_game_feeds": (jobs.clean_game_feeds, I.CLEAN_GAME_FEEDS_SQL),
    "game_lineup_entries": (jobs.game_lineup_entries, I.GAME_LINEUP_ENTRIES_SQL),
    "latest_game_feeds": (jobs.latest_game_feeds, I.LATEST_GAME_FEEDS_SQL),
    "latest_schedule_documents": (jobs.latest_schedule_documents, I.LATEST_SCHEDULE_DOCUMENTS_SQL),
    "flatten_schedules": (jobs.flatten_schedules, I.FLATTEN_SCHEDULES_SQL),
    "build_game_index": (jobs.build_game_index, I.BUILD_GAME_INDEX_SQL),
    "fetch_schedule_documents": (jobs.fetch_schedule_documents, I.FETCH_SCHEDULE_DOCUMENTS_SQL),
    "missing_schedule_days": (jobs.missing_schedule_days, I.MISSING_SCHEDULE_DAYS_SQL),
    "stale_game_feeds": (jobs.stale_game_feeds, I.STALE_GAME_FEEDS_SQL),
    "quarantine_bad_inputs": (jobs.quarantine_bad_inputs, I.QUARANTINE_BAD_INPUTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tables_root, folder, name):
    job, sql = CASES[name]
    tables = os.path.join(tables_root, folder)
    df = job(spark, tables)
    got = [tuple(r) for r in df.collect()]
    expected = duck_rows(tables, sql, df.columns)
    assert_same_rows(got, expected)
