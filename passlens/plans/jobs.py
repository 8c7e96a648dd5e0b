"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding ``plays``,
``schedules``, ``rosters`` and ``teams`` (a Parquet file or a partitioned
folder each), runs one analysis with its standard parameters over the whole
tables and returns the result as a lazy DataFrame. The building blocks they
compose live in ``passlens.operators``; use those directly for other
parameters.

Every job starts from the current version of each play (its latest
delivery), never from the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from passlens.operators import dropbacks as db
from passlens.operators import (
    adjustment,
    certainty,
    comebacks,
    completion,
    efficiency,
    identity,
    league,
    profiles,
    projection,
    quality,
    reconciliation,
    records,
    report,
    similarity,
    sketches,
    trends,
    win_probability,
)
from passlens.operators.lookups import season_headshots, team_lookup
from passlens.plans import dashboard, refresh, restatement, workspace
from passlens.plans.selections import Selection, saved_selections
from passlens.plans.summary import ALL_SEASONS, DEFAULT_SEASONS, passer_summary
from passlens.schemas import PLAYS, SUMMARY
from passlens.sources.checkpoints import materialize
from passlens.sources.curation import current_plays, current_plays_in_seasons, merge_into_current
from passlens.sources.export import export_csv, read_csv_export
from passlens.sources.ingest import ingest_plays, read_season_table, write_season_partitions
from passlens.sources.tables import Tables, read_merged, table_path
from passlens.streaming import live, upsert


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_plays(Tables(spark, tables_dir).plays())


def _summary(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    current = current_plays_in_seasons(t.plays(), params.get("seasons", DEFAULT_SEASONS))
    return passer_summary(current, t.schedules(), t.rosters(), t.teams(), **params)


def _context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The situation of each play, charted apart from the feed."""
    return spark.read.parquet(table_path(tables_dir, "play_context", spark))


def _dropbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return db.dropbacks(_current(spark, tables_dir))


# --- summaries -------------------------------------------------------------


def passer_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default summary: season 2025, regular season, weeks 1-18, at least
    150 attempts."""
    return _summary(spark, tables_dir)


def passer_summary_low_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular season of all ten seasons, weeks 1-18, at least 50 attempts:
    the lowest threshold the summary view offers, which also lists backups
    and short-season starters."""
    return _summary(spark, tables_dir, seasons=ALL_SEASONS, min_attempts=50)


def passer_summary_postseason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postseason games of all seasons, any week, at least 5 attempts."""
    return _summary(spark, tables_dir, seasons=ALL_SEASONS, game_type=db.POSTSEASON, weeks=None)


def passer_summary_all_seasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular season of all ten seasons, weeks 1-18, at least 150 attempts."""
    return _summary(spark, tables_dir, seasons=ALL_SEASONS)


def passer_summary_all_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular and postseason games together, all seasons, weeks 1-22 applied
    to both, at least 150 attempts."""
    return _summary(spark, tables_dir, seasons=ALL_SEASONS, game_type=db.BOTH, weeks=(1, 22), min_attempts=150)


# --- building blocks of the summary ----------------------------------------


def dropbacks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dropbacks(spark, tables_dir)


def passer_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return efficiency.passer_stats(_dropbacks(spark, tables_dir))


def pressure_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return efficiency.pressure_split(_dropbacks(spark, tables_dir))


def season_headshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_headshots(Tables(spark, tables_dir).rosters())


def team_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_lookup(Tables(spark, tables_dir).teams())


def completed_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.completed_games(Tables(spark, tables_dir).schedules())


# --- starters and records --------------------------------------------------


def game_attempts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.game_attempts(_current(spark, tables_dir))


def game_starters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.game_starters(records.game_attempts(_current(spark, tables_dir)))


def starter_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    starters = records.game_starters(records.game_attempts(current_plays(t.plays())))
    return records.starter_results(starters, records.completed_games(t.schedules()))


def passer_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return records.passer_records(current_plays(t.plays()), t.schedules())


def pivot_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.pivot_records(passer_records_job(spark, tables_dir))


def team_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.team_records(records.completed_games(Tables(spark, tables_dir).schedules()))


def team_starter_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.team_starter_counts(game_starters_job(spark, tables_dir))


# --- league views of the default summary -----------------------------------


def league_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.league_snapshot(_summary(spark, tables_dir))


def league_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.league_leaders(_summary(spark, tables_dir))


def league_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.league_average(_summary(spark, tables_dir))


def epa_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.epa_ranking(_summary(spark, tables_dir))


def success_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.success_ranking(_summary(spark, tables_dir))


def accuracy_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.accuracy_points(_summary(spark, tables_dir))


def accuracy_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.accuracy_summary(accuracy_points_job(spark, tables_dir))


def accuracy_quadrants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = accuracy_points_job(spark, tables_dir)
    return league.accuracy_quadrants(points, league.accuracy_summary(points))


# --- views of the all-seasons summary --------------------------------------


def _all_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary(spark, tables_dir, seasons=ALL_SEASONS)


def report_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.report_table(_all_seasons(spark, tables_dir))


def formatted_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.formatted_report(report_table_job(spark, tables_dir))


def leaders_by_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.leaders_by_season(_all_seasons(spark, tables_dir))


def league_average_by_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.league_average_by_season(_all_seasons(spark, tables_dir))


def distinct_seasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.distinct_seasons(_all_seasons(spark, tables_dir))


def distinct_passers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return league.distinct_passers(_all_seasons(spark, tables_dir))


def passer_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season percent ranks of every qualifying regular-season row."""
    return league.passer_percentiles(_all_seasons(spark, tables_dir))


def passer_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.passer_average(_all_seasons(spark, tables_dir))


def top_passers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.top_passers(trends.passer_average(_all_seasons(spark, tables_dir)))


def season_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.season_trend(_all_seasons(spark, tables_dir))


def passer_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.passer_context(_all_seasons(spark, tables_dir))


# --- weekly views ----------------------------------------------------------


def _regular_dropbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_plays_in_seasons(Tables(spark, tables_dir).plays(), ALL_SEASONS)
    rows = db.filter_seasons(db.dropbacks(current), ALL_SEASONS)
    return db.filter_games(rows, db.REGULAR, db.DEFAULT_WEEKS)


def weekly_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly passer figures of the regular season, weeks 1-18, all seasons."""
    return trends.weekly_stats(_regular_dropbacks(spark, tables_dir))


def low_sample_weeks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.low_sample_weeks(weekly_stats_job(spark, tables_dir))


def weekly_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly rows of the best passer by average EPA in the latest
    season of the all-seasons summary."""
    pick = trends.default_passer_season(_all_seasons(spark, tables_dir))
    return trends.weekly_breakdown(weekly_stats_job(spark, tables_dir), pick)


# --- identities, profiles and box scores ------------------------------------


def passer_summary_by_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.passer_summary_by_id(_dropbacks(spark, tables_dir))


def shared_passer_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.shared_passer_names(_dropbacks(spark, tables_dir))


def traded_passers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.traded_passers(_dropbacks(spark, tables_dir))


def pressure_by_season_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.pressure_by_season(_dropbacks(spark, tables_dir))


def weekly_league_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.weekly_league_average(_dropbacks(spark, tables_dir))


def passer_game_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.passer_game_log(_dropbacks(spark, tables_dir))


def weekly_rolling_epa_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passer's form over the last four starts."""
    current = _current(spark, tables_dir)
    return trends.rolling_epa(records.game_starters(records.game_attempts(current)), db.dropbacks(current))


def approx_epa_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_epa_quantiles(_dropbacks(spark, tables_dir))


def approx_distinct_passers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_passers(_dropbacks(spark, tables_dir))


# --- the raw feed: quality, ingestion and curation ---------------------------


def plays_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.plays_quality_report(Tables(spark, tables_dir).plays())


def late_play_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_play_audit(Tables(spark, tables_dir).plays())


def quarantine_bad_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows that fail a domain check to a quarantine table (and
    the valid rows to a checked table) and return the quarantined rows."""
    out = workspace.job_dir(spark, "quarantine_bad_plays")
    feed = read_merged(spark, table_path(tables_dir, "plays", spark), PLAYS, lost=quality.LOST_VALUES)
    good, bad = quality.split_bad_plays(feed)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    write_season_partitions(good, f"{out}/checked_plays")
    stored = spark.read.schema(bad.schema).parquet(f"{out}/quarantine")
    return stored.select("game_id", "play_id", "ingested_at", "reason")


def ingest_plays_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Load the plays file into a season-partitioned table in the shared
    workspace and return the table as written."""
    out = workspace.job_dir(spark, "ingest_plays", run_id)
    return ingest_plays(spark, table_path(tables_dir, "plays", spark), f"{out}/plays")


def merge_play_corrections_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Merge the plays feed into a new curated current-plays table and
    return the curated table."""
    out = workspace.job_dir(spark, "merge_play_corrections", run_id)
    plays = Tables(spark, tables_dir).plays()
    merge_into_current(spark, plays, f"{out}/current_plays", f"{out}/staging", reuse_staging=False)
    return read_season_table(spark, f"{out}/current_plays")


def export_report_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the all-seasons report to CSV and return it as read back."""
    out = workspace.job_dir(spark, "export_report_csv")
    rows = report.report_columns(_all_seasons(spark, tables_dir))
    export_csv(rows, f"{out}/report_csv")
    return read_csv_export(spark, f"{out}/report_csv", rows.schema)


def refresh_season_summaries_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the regular-season and postseason summaries of every season
    into a table partitioned by season and game type, and return it."""
    out = workspace.job_dir(spark, "refresh_season_summaries", run_id)
    t = Tables(spark, tables_dir)
    current = current_plays_in_seasons(t.plays(), ALL_SEASONS)
    return refresh.refresh_season_summaries(spark, current, t.schedules(), t.rosters(), t.teams(), f"{out}/summaries")


def publish_dashboard_job(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, curated_plays: str | None = None
) -> DataFrame:
    """Publish the tables behind all views of the dashboard together and
    return their main figures as published. ``curated_plays`` names a curated
    current-plays table to read instead of the deliveries in ``tables_dir``."""
    out = workspace.job_dir(spark, "publish_dashboard", run_id)
    t = Tables(spark, tables_dir)
    current = read_season_table(spark, curated_plays) if curated_plays else current_plays_in_seasons(t.plays(), ALL_SEASONS)
    dashboard.publish_dashboard(spark, current, t.schedules(), t.rosters(), t.teams(), out)
    return dashboard.main_figures(dashboard.read_dashboard(spark, out))


# --- streams -----------------------------------------------------------------


def _stream(spark: SparkSession, tables_dir: str, job: str, views: dict, run_id: str | None) -> str:
    """Run a stream to the end of what has landed. The same ``run_id``
    resumes an earlier run; without one a new run begins."""
    state = workspace.job_dir(spark, job, run_id)
    upsert.run_upsert_stream(spark, table_path(tables_dir, "plays", spark), state, views)
    return state


def stream_plays_upsert_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    state = _stream(spark, tables_dir, "stream_plays_upsert", {}, run_id)
    return upsert.read_current(spark, state)


def stream_passer_summary_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    view = live.summary_view(t.schedules(), t.rosters(), t.teams())
    state = _stream(spark, tables_dir, "stream_passer_summary", {"passer_summary": view}, run_id)
    return upsert.read_view(spark, state, "passer_summary", SUMMARY)


def stream_weekly_stats_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    state = _stream(spark, tables_dir, "stream_weekly_stats", {"weekly_stats": live.weekly_view}, run_id)
    return upsert.read_view(spark, state, "weekly_stats", live.WEEKLY_SCHEMA)


def stream_game_starters_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    state = _stream(spark, tables_dir, "stream_game_starters", {"game_starters": live.starters_view}, run_id)
    return upsert.read_view(spark, state, "game_starters", live.STARTER_SCHEMA)


def stream_passer_records_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    view = live.records_view(Tables(spark, tables_dir).schedules())
    state = _stream(spark, tables_dir, "stream_passer_records", {"passer_records": view}, run_id)
    return upsert.read_view(spark, state, "passer_records", live.RECORD_SCHEMA)


# --- models ----------------------------------------------------------------------


def opponent_adjusted_epa_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passer and defense effects fitted on 2025 regular-season dropbacks of
    weeks 1-18."""
    current = current_plays_in_seasons(Tables(spark, tables_dir).plays(), DEFAULT_SEASONS)
    rows = db.filter_games(db.filter_dropbacks(db.filter_seasons(current, DEFAULT_SEASONS)), db.REGULAR, db.DEFAULT_WEEKS)
    return adjustment.opponent_adjusted_epa(rows)


def expected_completion_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the expected-completion model on thrown passes of all current
    plays and score every thrown pass."""
    return completion.expected_completion(_current(spark, tables_dir))


def defense_pass_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every defense allowed against dropbacks, per season and type."""
    return profiles.defense_pass_profile(_current(spark, tables_dir))


def passer_depth_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passer-season's thrown passes by depth band."""
    return profiles.passer_depth_profile(_dropbacks(spark, tables_dir))


def passer_targets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom every passer threw to, all seasons and game types."""
    return profiles.passer_targets(_current(spark, tables_dir))


def situational_efficiency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passer efficiency by game situation, regular season of all ten seasons."""
    return profiles.situational_efficiency(_regular_dropbacks(spark, tables_dir), _context(spark, tables_dir))


def metric_stability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-year correlation of the passer measures, regular season of all
    ten seasons."""
    return profiles.metric_stability(_regular_dropbacks(spark, tables_dir))


def next_season_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passer-season's projection for the season after, regular season
    of all ten seasons."""
    return projection.next_season_projection(_regular_dropbacks(spark, tables_dir))


def model_cpoe_by_passer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion over expected per passer and season from a model fitted
    with the receivers' separation, next to the feed's own figure."""
    return completion.model_cpoe_by_passer(_current(spark, tables_dir), _context(spark, tables_dir))


# --- comparisons, certainty and stakes ----------------------------------------


def similar_passer_seasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most alike seasons of other passers for every row of the
    all-seasons summary."""
    return similarity.similar_passer_seasons(_all_seasons(spark, tables_dir))


def epa_ranking_certainty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How sure the EPA ranking of the 2025 regular season is."""
    current = current_plays_in_seasons(Tables(spark, tables_dir).plays(), DEFAULT_SEASONS)
    rows = db.filter_games(db.dropbacks(db.filter_seasons(current, DEFAULT_SEASONS)), db.REGULAR, db.DEFAULT_WEEKS)
    return certainty.epa_ranking_certainty(rows)


def passer_win_probability_added_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each passer's dropbacks moved the team's chance of winning."""
    t = Tables(spark, tables_dir)
    return win_probability.passer_win_probability_added(current_plays(t.plays()), _context(spark, tables_dir), t.schedules())


def comeback_wins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each starter's wins came after being behind late."""
    t = Tables(spark, tables_dir)
    return comebacks.comeback_wins(current_plays(t.plays()), _context(spark, tables_dir), t.schedules())


def reconcile_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose plays and schedule do not fit together."""
    t = Tables(spark, tables_dir)
    return reconciliation.reconcile_games(current_plays(t.plays()), t.schedules())


SAVED_SELECTIONS = (
    Selection("recent", (2023, 2024, 2025)),
    Selection("playoffs", ALL_SEASONS, db.POSTSEASON, None, metric="success_rate", record_type="postseason"),
    Selection("late_2025", (2025,), weeks=(10, 18), min_attempts=50, metric="cpoe"),
    Selection("all_games", ALL_SEASONS, db.BOTH, (1, 22), 150, "completion_pct", "postseason"),
)


def saved_selections_job(
    spark: SparkSession, tables_dir: str, selections: Sequence[Selection] = SAVED_SELECTIONS
) -> DataFrame:
    """Rank the passers of every saved selection in one run."""
    t = Tables(spark, tables_dir)
    seasons = {season for s in selections for season in s.seasons}
    return saved_selections(current_plays_in_seasons(t.plays(), seasons), t.schedules(), selections)


# --- restated figures and resolved ids ------------------------------------------


def restated_passer_games_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Publish every game's passer figures, or continue the table of an
    earlier run with the same ``run_id``, and list the figures that late
    plays and corrections restated."""
    out = workspace.job_dir(spark, "restated_passer_games", run_id)
    return restatement.restated_games(restatement.publish_games(spark, Tables(spark, tables_dir).plays(), f"{out}/games"))


def resolve_passer_ids_job(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Write all current plays with missing passer ids filled in, as a
    season-partitioned table in the shared workspace, and list what was
    found for each play that lacked one."""
    out = workspace.job_dir(spark, "resolve_passer_ids", run_id)
    t = Tables(spark, tables_dir)
    current = current_plays(t.plays())
    resolved = materialize(identity.resolved_ids(current, t.rosters()))
    write_season_partitions(identity.with_resolved_ids(current, resolved), f"{out}/plays")
    return resolved
