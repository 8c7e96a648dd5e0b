"""Every job with an exact answer equals its plain-SQL statement run by
DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from passlens.plans import equivalent_sql as sql
from passlens.plans import jobs

from compare import assert_same_rows, duckdb_result

CASES = {
    "passer_summary_job": sql.PASSER_SUMMARY,
    "passer_summary_postseason_job": sql.PASSER_SUMMARY_POSTSEASON,
    "passer_summary_all_seasons_job": sql.PASSER_SUMMARY_ALL_SEASONS,
    "passer_summary_all_games_job": sql.PASSER_SUMMARY_ALL_GAMES,
    "dropbacks_job": sql.DROPBACKS,
    "passer_stats_job": sql.PASSER_STATS,
    "pressure_split_job": sql.PRESSURE_SPLIT,
    "season_headshots_job": sql.SEASON_HEADSHOTS,
    "team_lookup_job": sql.TEAM_LOOKUP,
    "completed_games_job": sql.COMPLETED_GAMES,
    "game_attempts_job": sql.GAME_ATTEMPTS,
    "game_starters_job": sql.GAME_STARTERS,
    "starter_results_job": sql.STARTER_RESULTS,
    "passer_records_job": sql.PASSER_RECORDS,
    "pivot_records_job": sql.PIVOT_RECORDS,
    "team_records_job": sql.TEAM_RECORDS,
    "team_starter_counts_job": sql.TEAM_STARTER_COUNTS,
    "league_snapshot_job": sql.LEAGUE_SNAPSHOT,
    "league_leaders_job": sql.LEAGUE_LEADERS,
    "league_average_job": sql.LEAGUE_AVERAGE,
    "epa_ranking_job": sql.EPA_RANKING,
    "success_ranking_job": sql.SUCCESS_RANKING,
    "accuracy_points_job": sql.ACCURACY_POINTS,
    "accuracy_summary_job": sql.ACCURACY_SUMMARY,
    "accuracy_quadrants_job": sql.ACCURACY_QUADRANTS,
    "report_table_job": sql.REPORT_TABLE,
    "formatted_report_job": sql.FORMATTED_REPORT,
    "leaders_by_season_job": sql.LEADERS_BY_SEASON,
    "league_average_by_season_job": sql.LEAGUE_AVERAGE_BY_SEASON,
    "distinct_seasons_job": sql.DISTINCT_SEASONS,
    "distinct_passers_job": sql.DISTINCT_PASSERS,
    "passer_average_job": sql.PASSER_AVERAGE,
    "top_passers_job": sql.TOP_PASSERS,
    "season_trend_job": sql.SEASON_TREND,
    "passer_context_job": sql.PASSER_CONTEXT,
    "weekly_stats_job": sql.WEEKLY_STATS,
    "weekly_rolling_epa_job": sql.WEEKLY_ROLLING_EPA,
    "low_sample_weeks_job": sql.LOW_SAMPLE_WEEKS,
    "weekly_breakdown_job": sql.WEEKLY_BREAKDOWN,
    "passer_summary_by_id_job": sql.PASSER_SUMMARY_BY_ID,
    "shared_passer_names_job": sql.SHARED_PASSER_NAMES,
    "traded_passers_job": sql.TRADED_PASSERS,
    "pressure_by_season_job": sql.PRESSURE_BY_SEASON,
    "weekly_league_average_job": sql.WEEKLY_LEAGUE_AVERAGE,
    "passer_game_log_job": sql.PASSER_GAME_LOG,
    "plays_quality_report_job": sql.PLAYS_QUALITY_REPORT,
    "late_play_audit_job": sql.LATE_PLAY_AUDIT,
    "quarantine_bad_plays_job": sql.QUARANTINE_BAD_PLAYS,
    "ingest_plays_job": sql.INGEST_PLAYS,
    "merge_play_corrections_job": sql.MERGE_PLAY_CORRECTIONS,
    "export_report_csv_job": sql.EXPORT_REPORT_CSV,
    "refresh_season_summaries_job": sql.REFRESH_SEASON_SUMMARIES,
    "stream_plays_upsert_job": sql.MERGE_PLAY_CORRECTIONS,
    "stream_passer_summary_job": sql.PASSER_SUMMARY,
    "stream_weekly_stats_job": sql.WEEKLY_STATS,
    "stream_game_starters_job": sql.GAME_STARTERS,
    "stream_passer_records_job": sql.PASSER_RECORDS,
    "defense_pass_profile_job": sql.DEFENSE_PASS_PROFILE,
    "passer_depth_profile_job": sql.PASSER_DEPTH_PROFILE,
    "passer_percentiles_job": sql.PASSER_PERCENTILES,
    "situational_efficiency_job": sql.SITUATIONAL_EFFICIENCY,
    "metric_stability_job": sql.METRIC_STABILITY,
    "similar_passer_seasons_job": sql.SIMILAR_PASSER_SEASONS,
    "passer_win_probability_added_job": sql.PASSER_WIN_PROBABILITY_ADDED,
    "resolve_passer_ids_job": sql.RESOLVE_PASSER_IDS,
    "restated_passer_games_job": sql.RESTATED_PASSER_GAMES,
    "saved_selections_job": sql.SAVED_SELECTIONS,
    "comeback_wins_job": sql.COMEBACK_WINS,
    "passer_targets_job": sql.PASSER_TARGETS,
    "publish_dashboard_job": sql.PUBLISH_DASHBOARD,
    "reconcile_games_job": sql.RECONCILE_GAMES,
}


@pytest.mark.parametrize("job", sorted(CASES))
def test_job_equals_sql(spark, sf001, job):
    assert_same_rows(getattr(jobs, job)(spark, sf001), duckdb_result(sf001, CASES[job]))


ODD_CASES = [
    "passer_summary_job",
    "passer_summary_all_seasons_job",
    "report_table_job",
    "formatted_report_job",
    "leaders_by_season_job",
    "passer_percentiles_job",
    "defense_pass_profile_job",
    "passer_depth_profile_job",
    "traded_passers_job",
    "quarantine_bad_plays_job",
    "stream_plays_upsert_job",
    "passer_summary_postseason_job",
    "passer_stats_job",
    "passer_records_job",
    "season_headshots_job",
    "completed_games_job",
    "plays_quality_report_job",
    "late_play_audit_job",
    "merge_play_corrections_job",
    "shared_passer_names_job",
    "weekly_stats_job",
    "weekly_rolling_epa_job",
    "situational_efficiency_job",
    "metric_stability_job",
    "similar_passer_seasons_job",
    "passer_win_probability_added_job",
    "resolve_passer_ids_job",
    "restated_passer_games_job",
    "saved_selections_job",
    "comeback_wins_job",
    "passer_targets_job",
    "publish_dashboard_job",
    "reconcile_games_job",
]


@pytest.mark.parametrize("job", ODD_CASES)
def test_job_equals_sql_on_odd_rows(spark, data_root, job):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same_rows(getattr(jobs, job)(spark, odd), duckdb_result(odd, CASES[job]))
