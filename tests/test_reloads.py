"""Files that differ, partitions that become empty, and plays that move."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from passlens import schemas
from passlens.sources.curation import merge_into_current
from passlens.sources.export import export_csv, read_csv_export
from passlens.sources.ingest import ingest_plays, read_season_table
from edge_fixture import plays_df


@pytest.mark.parametrize("narrow_first", [True, False])
@pytest.mark.parametrize("retyped", [True, False])
def test_files_of_a_folder_may_differ(spark, scratch, narrow_first, retyped):
    plays = plays_df(spark)
    narrow = plays.drop("desc", "was_pressure")
    if retyped:
        narrow = narrow.withColumn("week", F.col("week").cast("string"))
    for frame in (narrow, plays) if narrow_first else (plays, narrow):
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    table = ingest_plays(spark, f"{scratch}/feed", f"{scratch}/plays")
    assert table.count() == 2 * plays.count() and table.where("week is null").count() == 2 * plays.where("week is null").count()
    assert table.where("`desc` is not null").count() == plays.where("`desc` is not null").count()


def test_a_season_without_rows_is_emptied(spark, scratch):
    plays = plays_df(spark)
    season = plays.where("season is not null").first()["season"]
    plays.write.parquet(f"{scratch}/all")
    plays.where(F.col("season") != season).write.parquet(f"{scratch}/less")
    ingest_plays(spark, f"{scratch}/all", f"{scratch}/plays")
    left = ingest_plays(spark, f"{scratch}/less", f"{scratch}/plays", seasons=[season])
    assert left.where(F.col("season") == season).isEmpty()
    assert left.count() == plays.where(F.col("season") != season).count()


def test_a_correction_may_move_a_play_to_another_week(spark, scratch):
    one = plays_df(spark).where("season is not null and week is not null").limit(1).select(*schemas.PLAYS.fieldNames())
    one = spark.createDataFrame(one.collect(), schemas.PLAYS)
    moved = one.withColumns({"week": F.col("week") + 1, "ingested_at": F.col("ingested_at") + F.expr("interval 1 day")})
    for n, rows in enumerate((one, moved)):
        merge_into_current(spark, rows, f"{scratch}/current", f"{scratch}/staging{n}")
    assert [r["week"] for r in read_season_table(spark, f"{scratch}/current").collect()] == [one.first()["week"] + 1]


def test_csv_keeps_blanks_and_line_breaks(spark, scratch):
    # Made-up names with awkward characters for the test.
    rows = [(" T.Q ",), ("two\nlines",), ('a "b", c',), ("",), (None,)]
    df = spark.createDataFrame(rows, "QB string").withColumn("n", F.lit(1))
    export_csv(df, f"{scratch}/csv")
    assert sorted((r.QB,) for r in read_csv_export(spark, f"{scratch}/csv", df.schema).where("QB is not null").collect()) == sorted(r for r in rows if r[0] is not None)
