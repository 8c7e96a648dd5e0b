"""Tables stored as folders (such as season-partitioned ones) read like files."""

from __future__ import annotations

import os

from passlens.plans import jobs
from passlens.sources.tables import Tables, table_path

from compare import rows_of


def test_folder_tables_give_the_same_results(spark, sf0001, scratch):
    files = Tables(spark, sf0001)
    files.plays().write.partitionBy("season").parquet(os.path.join(scratch, "plays"))
    files.schedules().write.parquet(os.path.join(scratch, "schedules"))
    files.rosters().write.parquet(os.path.join(scratch, "rosters"))
    files.teams().write.parquet(os.path.join(scratch, "teams"))
    assert table_path(scratch, "plays", spark) == os.path.join(scratch, "plays")
    assert table_path(sf0001, "plays", spark) == os.path.join(sf0001, "plays.parquet")
    for job in ("passer_records_job", "weekly_stats_job", "team_lookup_job"):
        a = getattr(jobs, job)(spark, sf0001)
        b = getattr(jobs, job)(spark, scratch)
        assert rows_of(a.toPandas(), a.columns) == rows_of(b.toPandas(), a.columns), job
