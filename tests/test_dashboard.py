"""Publishing the dashboard's tables together, reconciling games, late
comebacks, targets and projections on small rows made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from passlens.operators import comebacks, reconciliation
from passlens.plans import dashboard, jobs
from passlens.schemas import PLAYS, SCHEDULES
from passlens.sources.tables import Tables

from compare import assert_same_rows

PLAY = dict.fromkeys(PLAYS.fieldNames()) | {
    "ingested_at": datetime(2025, 9, 7), "season": 2025, "week": 1, "season_type": "REG", "pass_attempt": 1, "epa": 0.1, "desc": "",
}
GAME = dict.fromkeys(SCHEDULES.fieldNames()) | {"season": 2025, "week": 1, "game_type": "REG", "home_score": 20, "away_score": 17}


def plays_of(spark, rows):
    return spark.createDataFrame([tuple({**PLAY, "play_id": i, "play_seq": i, **row}.values()) for i, row in enumerate(rows)], PLAYS)


def games_of(spark, rows):
    return spark.createDataFrame([tuple({**GAME, **row}.values()) for row in rows], SCHEDULES)


def main_rows(views):
    return sorted(map(str, dashboard.main_figures(views).collect()))


def test_a_failed_run_leaves_the_published_dashboard(spark, sf0001, scratch, monkeypatch):
    t = Tables(spark, sf0001)
    tables = (t.schedules(), t.rosters(), t.teams())
    with pytest.raises(FileNotFoundError):
        dashboard.read_dashboard(spark, scratch)
    dashboard.publish_dashboard(spark, t.plays(), *tables, scratch)
    before = main_rows(dashboard.read_dashboard(spark, scratch))
    views = dashboard.dashboard_views(t.plays().where("season < 2020"), *tables)
    broken = views | {"weekly": views["weekly"].withColumn("season", F.raise_error(F.lit("stopped")).cast("int"))}
    with monkeypatch.context() as patch:
        patch.setattr(dashboard, "dashboard_views", lambda *_: broken)
        with pytest.raises(Exception, match="stopped"):
            dashboard.publish_dashboard(spark, t.plays(), *tables, scratch)
    assert before and main_rows(dashboard.read_dashboard(spark, scratch)) == before
    dashboard.publish_dashboard(spark, t.plays().where("season < 2020"), *tables, scratch)
    assert main_rows(dashboard.read_dashboard(spark, scratch)) != before


def test_views_without_rows_are_published_with_all_columns(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    full = dashboard.dashboard_views(t.plays(), t.schedules(), t.rosters(), t.teams())
    dashboard.publish_dashboard(spark, t.plays().limit(0), t.schedules(), t.rosters(), t.teams(), scratch)
    for view, table in dashboard.read_dashboard(spark, scratch).items():
        assert table.isEmpty() and table.columns == full[view].columns


def test_dashboard_from_the_curated_table_equals_that_from_deliveries(spark, sf001, scratch):
    jobs.merge_play_corrections_job(spark, sf001, run_id="dashboard-" + os.path.basename(scratch))
    root = spark.conf.get("spark.checkpoint.dir")
    curated = os.path.join(root, "passlens", "merge_play_corrections", "dashboard-" + os.path.basename(scratch), "current_plays")
    assert_same_rows(jobs.publish_dashboard_job(spark, sf001, curated_plays=curated), jobs.publish_dashboard_job(spark, sf001).toPandas())


def test_each_problem_of_a_game_is_found(spark):
    fine = [{"posteam": "AAA", "passer_player_name": "A.One"}, {"posteam": "BBB", "passer_player_name": "B.Two"}]
    of = lambda game, *more, **change: [{"game_id": game, **row, **change} for row in (*fine, *more)]
    plays = plays_of(spark, [
        *of("good", {"posteam": None}), *of("unlisted"), *of("open"), *of("moved", week=2), *of("playoff"),
        *of("stranger", {"posteam": "CCC"}), *of("silent", passer_player_name=None),
    ])
    sides = {"home_team": "AAA", "away_team": "BBB"}
    games = games_of(spark, [
        *({"game_id": g, **sides} for g in ("good", "moved", "stranger", "silent", "missing")), {"game_id": "cancelled", **sides, "home_score": None},
        {"game_id": "open", **sides, "away_score": None}, {"game_id": "playoff", **sides, "game_type": None},
    ])
    found = {(r.game_id, r.problem, r.plays) for r in reconciliation.reconcile_games(plays, games).collect()}
    assert found == {
        ("missing", "no_plays", 0), ("unlisted", "no_schedule", 2), ("open", "no_result", 2), ("moved", "week_differs", 2),
        ("playoff", "type_differs", 2), ("stranger", "team_unknown", 3), ("silent", "no_starter", 2),
    }


def test_comebacks_count_late_deficits_seen_from_either_side(spark):
    play = {"game_id": "g", "posteam": "AAA", "passer_player_name": "A.One", "qtr": 4}
    plays = plays_of(spark, [play, {**play, "posteam": "BBB", "passer_player_name": "B.Two"}, {**play, "qtr": 3}, {**play, "posteam": None}])
    context = spark.createDataFrame([("g", 0, -3), ("g", 0, -3), ("g", 1, 7), ("g", 2, -21), ("g", 3, -30)], "game_id string, play_id long, score_differential int")
    games = games_of(spark, [{"game_id": "g", "home_team": "AAA", "away_team": "BBB"}])
    rows = {r.QB: r[3:] for r in comebacks.comeback_wins(plays, context, games).collect()}
    assert rows == {"A.One": (1, 1, 1, 1, 7), "B.Two": (1, 0, 0, 0, None)}


def drawn_seasons(spark, lasting: float, passing: float):
    """Made-up dropbacks of passers over ten seasons, with differences that
    last and others that each season draws anew."""
    passer = spark.range(60).select(F.concat(F.lit("p"), "id").alias("passer_player_id"), (F.randn(1) * lasting).alias("skill"))
    seasons = passer.select("*", F.explode(F.sequence(F.lit(2016), F.lit(2025))).alias("season")).withColumn("form", F.randn(2) * passing)
    plays = seasons.select("*", F.explode(F.sequence(F.lit(1), F.lit(200))).alias("play"))
    return plays.select("season", "passer_player_id", F.lit(1).alias("pass_attempt"), (F.col("skill") + F.col("form") + F.randn(3) * 1.3).alias("epa"))
