"""Physical plans: season pruning, column pruning, hash aggregation over
plays and no Python in any job."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from passlens.operators.dropbacks import game_filter
from passlens.plans import jobs
from passlens.plans.summary import passer_game_cells
from passlens.sources.curation import current_plays_in_seasons
from passlens.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_prunes_seasons_and_columns(spark, sf001):
    current = current_plays_in_seasons(Tables(spark, sf001).plays(), [2025])
    plan = _plan(passer_game_cells(current.where(F.col("season") == 2025)).where(game_filter()))
    assert "EqualTo(season,2025)" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "plays.parquet" in line]
    assert scans
    for scan in scans:
        assert "desc:string" not in scan and "yards_after_catch" not in scan


def test_plays_are_hash_aggregated(spark, sf001):
    plan = _plan(jobs.passer_stats_job(spark, sf001))
    lines = plan.splitlines()
    first_agg = max(i for i, line in enumerate(lines) if "Aggregate" in line)
    assert "HashAggregate" in lines[first_agg]


@pytest.mark.parametrize(
    "job",
    [
        "passer_summary_job",
        "passer_records_job",
        "weekly_stats_job",
        "plays_quality_report_job",
        "late_play_audit_job",
        "passer_game_log_job",
        "approx_epa_quantiles_job",
        "shared_passer_names_job",
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(getattr(jobs, job)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan, marker


def test_summary_reads_plays_through_its_cells_only(spark, sf001):
    # The plays are scanned once, into the checkpointed cells; the summary's
    # own plan reads the cells, never the plays again.
    plan = _plan(jobs.passer_summary_job(spark, sf001))
    assert "plays.parquet" not in plan
    assert "ExistingRDD" in plan
