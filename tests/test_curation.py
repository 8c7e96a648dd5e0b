"""Current plays, the curated-table merge and season-partitioned ingestion."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from passlens import schemas
from passlens.sources import curation, storage
from passlens.sources.curation import current_plays, current_plays_in_seasons, merge_into_current
from passlens.sources.ingest import ingest_plays, read_season_table
from passlens.sources.tables import read_plays

from compare import rows_of
from edge_fixture import plays_df

T0 = dt.datetime(2025, 9, 7, 17, 0, tzinfo=dt.timezone.utc)


def _rows(df):
    return rows_of(df.toPandas(), schemas.PLAYS.fieldNames())


def _delivery(spark, game_id, play_id, seconds, epa, season=2025, week=1):
    base = plays_df(spark).first().asDict()
    base.update(
        game_id=game_id, play_id=play_id, play_seq=play_id, ingested_at=T0 + dt.timedelta(seconds=seconds),
        epa=epa, season=season, week=week,
    )
    return tuple(base[f] for f in schemas.PLAYS.fieldNames())


def test_latest_delivery_wins_and_copies_collapse(spark):
    rows = [
        _delivery(spark, "g1", 1, 0, 0.5),
        _delivery(spark, "g1", 1, 0, 0.5),  # an exact repeat
        _delivery(spark, "g1", 1, 3600, -0.25),  # a later correction
        _delivery(spark, "g1", 2, 10, 1.0),
        _delivery(spark, "g2", 1, 20, 2.0),  # same play number, other game
    ]
    out = current_plays(spark.createDataFrame(rows, schemas.PLAYS))
    got = {(r["game_id"], r["play_id"]): r["epa"] for r in out.collect()}
    assert got == {("g1", 1): -0.25, ("g1", 2): 1.0, ("g2", 1): 2.0}


def test_season_pruned_current_plays_match_the_full_ones(spark):
    rows = [
        _delivery(spark, "g1", 1, 0, 0.5, season=2025),
        _delivery(spark, "g1", 1, 60, 0.7, season=2024),  # the latest version moved season
        _delivery(spark, "g1", 2, 0, 0.1, season=2024),
        _delivery(spark, "g1", 2, 60, 0.2, season=2025),  # moved into 2025
        _delivery(spark, "g2", 1, 0, 0.3, season=2025),
    ]
    df = spark.createDataFrame(rows, schemas.PLAYS)
    for seasons in ([2025], [2024], [2024, 2025], [2023]):
        expected = current_plays(df).where(F.col("season").isin(seasons))
        assert _rows(current_plays_in_seasons(df, seasons)) == _rows(expected)


def test_merge_is_order_and_split_independent(spark, sf0001, scratch):
    plays = read_plays(spark, os.path.join(sf0001, "plays.parquet"))
    expected = _rows(current_plays(plays))
    parts = plays.randomSplit([1.0, 1.0, 1.0], seed=7)
    orders = {"forward": [0, 1, 2], "backward": [2, 1, 0], "again": [1, 0, 2, 0, 1]}
    for name, order in orders.items():
        table = f"{scratch}/{name}/current"
        for step, i in enumerate(order):
            merge_into_current(spark, parts[i], table, f"{scratch}/{name}/staging-{step}")
        assert _rows(read_season_table(spark, table)) == expected, name


def test_merging_older_rows_changes_nothing(spark, scratch):
    new = spark.createDataFrame([_delivery(spark, "g1", 1, 600, 1.5)], schemas.PLAYS)
    old = spark.createDataFrame([_delivery(spark, "g1", 1, 0, -1.0), _delivery(spark, "g1", 2, 0, 0.5)], schemas.PLAYS)
    table = f"{scratch}/current"
    merge_into_current(spark, new, table, f"{scratch}/s1")
    merge_into_current(spark, old, table, f"{scratch}/s2")
    got = {(r["game_id"], r["play_id"]): r["epa"] for r in read_season_table(spark, table).collect()}
    assert got == {("g1", 1): 1.5, ("g1", 2): 0.5}


def test_retry_reuses_a_completed_staging_copy(spark, scratch):
    first = spark.createDataFrame([_delivery(spark, "g1", 1, 0, 0.5)], schemas.PLAYS)
    batch = spark.createDataFrame([_delivery(spark, "g1", 1, 60, 0.9), _delivery(spark, "g1", 2, 0, 0.1)], schemas.PLAYS)
    table = f"{scratch}/current"
    merge_into_current(spark, first, table, f"{scratch}/s0")
    merge_into_current(spark, batch, table, f"{scratch}/s1", reuse_staging=True)
    once = _rows(read_season_table(spark, table))
    # A replay of the same batch after a failure finds its staging copy.
    assert storage.is_complete(spark, f"{scratch}/s1")
    merge_into_current(spark, batch, table, f"{scratch}/s1", reuse_staging=True)
    assert _rows(read_season_table(spark, table)) == once
    # The staging copy is what gets applied: rows offered again with it are
    # not recomputed.
    other = spark.createDataFrame([_delivery(spark, "g1", 1, 9999, -5.0)], schemas.PLAYS)
    merge_into_current(spark, other, table, f"{scratch}/s1", reuse_staging=True)
    assert _rows(read_season_table(spark, table)) == once


def test_a_merge_stopped_during_the_swap_loses_no_play(spark, scratch, monkeypatch):
    table, staging = f"{scratch}/current", f"{scratch}/staging"
    merge = lambda *rows: merge_into_current(spark, spark.createDataFrame(rows, schemas.PLAYS), table, staging)
    merge(_delivery(spark, "g1", 1, 0, 0.5), _delivery(spark, "g1", 2, 0, 0.25))
    write = curation.write_season_partitions

    def stopped(rows, path, *args, **options):
        if path != table:
            return write(rows, path, *args, **options)
        # As if the old files were gone and the new ones not yet in place.
        write(rows.limit(0), path, curation.CURATED_PARTITIONS, scope=[tuple(r) for r in rows.select("season", "week").distinct().collect()])
        raise RuntimeError("stopped")

    late = _delivery(spark, "g1", 3, 60, 0.75)
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(curation, "write_season_partitions", stopped)
        merge(late)
    assert read_season_table(spark, table).isEmpty()
    merge(late)
    assert sorted(r.play_id for r in read_season_table(spark, table).collect()) == [1, 2, 3]
    merge(_delivery(spark, "g1", 1, 90, 0.1))
    assert {r.play_id: r.epa for r in read_season_table(spark, table).collect()} == {1: 0.1, 2: 0.25, 3: 0.75}


def test_ingest_replaces_only_reloaded_seasons(spark, sf0001, scratch):
    source = os.path.join(sf0001, "plays.parquet")
    table = f"{scratch}/plays"
    full = ingest_plays(spark, source, table)
    raw = read_plays(spark, source)
    assert full.count() == raw.count()
    assert full.columns == schemas.PLAYS.fieldNames()
    before = full.groupBy("season").count().collect()
    again = ingest_plays(spark, source, table, seasons=[2025])
    assert sorted(map(tuple, again.groupBy("season").count().collect())) == sorted(map(tuple, before))
    # A reload from a file that holds only some rows replaces only its seasons.
    part = f"{scratch}/part.parquet"
    raw.where(F.col("season") == 2024).limit(10).write.parquet(part)
    after = ingest_plays(spark, part, table)
    counts = dict(map(tuple, after.groupBy("season").count().collect()))
    assert counts[2024] == 10
    assert counts[2025] == dict(map(tuple, before))[2025]


def test_ingest_conforms_files_with_other_columns_and_types(spark, scratch):
    # Two made-up season files: one stores epa as float and lacks desc and
    # was_pressure; the other carries an extra column and stores week as long.
    a = spark.createDataFrame(
        [("2024_01_A_B", 1, 1, T0, 2024, 1, "REG", float("nan"))],
        "game_id string, play_id long, play_seq long, ingested_at timestamp, season int, week int, "
        "season_type string, epa float",
    )
    b = spark.createDataFrame(
        [("2025_01_A_B", 2, 2, T0, 2025, 1, "REG", 0.5, "x", True)],
        "game_id string, play_id long, play_seq long, ingested_at timestamp, season int, week long, "
        "season_type string, epa double, extra string, was_pressure boolean",
    )
    a.write.parquet(f"{scratch}/a.parquet")
    b.write.parquet(f"{scratch}/b.parquet")
    table = ingest_plays(spark, [f"{scratch}/a.parquet", f"{scratch}/b.parquet"], f"{scratch}/plays")
    assert table.columns == schemas.PLAYS.fieldNames()
    assert [f.dataType for f in table.schema] == [f.dataType for f in schemas.PLAYS]
    rows = {r["season"]: r for r in table.collect()}
    assert rows[2024]["epa"] is None and rows[2024]["desc"] is None and rows[2024]["was_pressure"] is None
    assert rows[2025]["epa"] == 0.5 and rows[2025]["week"] == 1 and rows[2025]["was_pressure"] is True
