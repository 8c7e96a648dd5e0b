"""Invariants that must hold whatever the data: partitioning does not
change results, outcomes add up, thresholds only remove rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from passlens.operators import records
from passlens.plans.summary import ALL_SEASONS, passer_summary
from passlens.sources.curation import current_plays
from passlens.sources.tables import Tables

from compare import rows_of


def _summary(t, plays, **kw):
    return passer_summary(current_plays(plays), t.schedules(), t.rosters(), t.teams(), seasons=ALL_SEASONS, **kw)


def test_repartitioning_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    base = _summary(t, t.plays())
    shuffled = _summary(t, t.plays().repartition(13, "posteam"))
    cols = base.columns
    assert rows_of(base.toPandas(), cols) == rows_of(shuffled.toPandas(), cols)


def test_outcomes_add_up_to_scored_starts(spark, sf001):
    t = Tables(spark, sf001)
    starters = records.game_starters(records.game_attempts(current_plays(t.plays())))
    results = records.starter_results(starters, records.completed_games(t.schedules()))
    totals = records.win_loss_totals(results).agg(
        F.sum("wins").alias("w"), F.sum("losses").alias("l"), F.sum("ties").alias("t")
    ).first()
    assert totals["w"] + totals["l"] + totals["t"] == results.count()
    assert results.where(F.col("w") + F.col("l") + F.col("t") != 1).count() == 0


def test_raising_the_threshold_only_removes_rows(spark, sf001):
    t = Tables(spark, sf001)
    low = _summary(t, t.plays(), min_attempts=50)
    high = _summary(t, t.plays(), min_attempts=200)
    cols = low.columns
    high_rows, low_rows = rows_of(high.toPandas(), cols), rows_of(low.toPandas(), cols)
    assert set(high_rows) <= set(low_rows)
    assert len(high_rows) < len(low_rows)


def test_records_do_not_depend_on_weeks(spark, sf001):
    t = Tables(spark, sf001)
    wide = _summary(t, t.plays(), weeks=(1, 18)).select("season", "QB", "reg_record", "post_record")
    narrow = _summary(t, t.plays(), weeks=(1, 9), min_attempts=1).select("season", "QB", "reg_record", "post_record")
    joined = wide.join(narrow, on=["season", "QB"], how="inner")
    assert joined.count() > 0
    mismatch = joined.where(
        (wide["reg_record"] != narrow["reg_record"]) | (wide["post_record"] != narrow["post_record"])
    )
    assert mismatch.count() == 0
