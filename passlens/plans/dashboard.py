"""The tables behind the dashboard, published together.

Each run writes its tables into a folder of its own. A marker file, made
after the last table is complete, publishes the run; readers open the latest
run that has one. So they see all views of one run or all of the run before,
also when a run fails halfway.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passlens.operators import dropbacks as db
from passlens.operators import league, report, trends
from passlens.plans.summary import ALL_SEASONS, DEFAULT_SEASONS, passer_game_cells, summary_from_cells
from passlens.sources import storage
from passlens.sources.checkpoints import materialize

# The view's name and the column of its main figure.
VIEWS = {
    "epa_rank": "metric_value",
    "accuracy": "cpoe",
    "trend": "value",
    "weekly": "epa_per_play",
    "success_rank": "metric_value",
    "data": "epa_per_play",
}
PUBLISHED = "_PUBLISHED"


def dashboard_views(current: DataFrame, schedules: DataFrame, rosters: DataFrame, teams: DataFrame) -> dict[str, DataFrame]:
    """The table of every view, all from one reading of the current plays:
    the named dropbacks are materialized once, with the columns that the
    views need."""
    named = db.filter_seasons(current, ALL_SEASONS).where(db.is_dropback() & F.col("passer_player_name").isNotNull())
    plays = materialize(named.select(*db.DROPBACK_COLUMNS))
    cells = materialize(passer_game_cells(plays))
    summary = lambda seasons: materialize(
        summary_from_cells(cells.where(F.col("season").isin(list(seasons))), schedules, rosters, teams, seasons)
    )
    latest, every = summary(DEFAULT_SEASONS), summary(ALL_SEASONS)
    return {
        "epa_rank": league.epa_ranking(latest),
        "accuracy": league.accuracy_points(latest),
        "trend": trends.season_trend(every),
        "weekly": trends.weekly_stats(db.filter_games(db.dropbacks(plays))),
        "success_rank": league.success_ranking(latest),
        "data": report.report_table(every),
    }


def publish_dashboard(
    spark: SparkSession, current: DataFrame, schedules: DataFrame, rosters: DataFrame, teams: DataFrame, path: str
) -> str:
    """Write every view under ``path`` and publish them together. Returns
    the folder of this run. Earlier runs stay readable where they are."""
    runs = [int(name.split("-")[0]) for name in storage.names(spark, path)]
    folder = f"{path}/{max(runs, default=0) + 1:010d}-{uuid.uuid4().hex}"
    for view, table in dashboard_views(current, schedules, rosters, teams).items():
        table.write.parquet(f"{folder}/{view}")
    storage.mark(spark, f"{folder}/{PUBLISHED}")
    return folder


def read_dashboard(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of the latest published run, by view."""
    runs = [name for name in storage.names(spark, path) if storage.exists(spark, f"{path}/{name}/{PUBLISHED}")]
    if not runs:
        raise FileNotFoundError(f"no dashboard has been published in {path}")
    return {view: spark.read.parquet(f"{path}/{runs[-1]}/{view}") for view in VIEWS}


def main_figures(views: dict[str, DataFrame]) -> DataFrame:
    """Every row of every view with its main figure. Weekly rows span teams
    and have none; only they have a week."""

    def rows(view: str) -> DataFrame:
        weekly = view == "weekly"
        team, week = (F.lit(None), F.col("week")) if weekly else (F.col("Team"), F.lit(None))
        return views[view].select(
            F.lit(view).alias("view"), "season", "QB", team.cast("string").alias("Team"), week.cast("int").alias("week"),
            F.col(VIEWS[view]).alias("value"),
        )

    return reduce(DataFrame.union, map(rows, VIEWS))
