"""Feed checks on a made-up feed with known defects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from passlens import schemas
from passlens.operators.quality import late_play_audit, plays_quality_report, split_bad_plays
from passlens.plans import jobs
from passlens.sources.tables import read_merged

from edge_fixture import plays_df

T0 = dt.datetime(2025, 9, 7, 17, 0, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def _row(spark, game, play, at, **changes):
    d = plays_df(spark).first().asDict()
    d.update(game_id=game, play_id=play, play_seq=play, ingested_at=at, passer_player_id="p9")
    d.update(changes)
    return tuple(d[f] for f in schemas.PLAYS.fieldNames())


def _feed(spark):
    # A made-up feed: one repeat, one correction, one late row, a name with
    # a trailing space, a name without an id, a dropback without an EPA and
    # one without a team.
    rows = [
        _row(spark, "g1", 1, T0),
        _row(spark, "g1", 1, T0),
        _row(spark, "g1", 2, T0 + dt.timedelta(minutes=1)),
        _row(spark, "g1", 2, T0 + 2 * DAY, epa=0.9),
        _row(spark, "g1", 3, T0, passer_player_name="A.Ace ", passer_player_id="p1"),
        _row(spark, "g2", 1, T0, passer_player_id=None),
        _row(spark, "g2", 2, T0, epa=None),
        _row(spark, "g2", 3, T0 + DAY, posteam=None),
    ]
    return spark.createDataFrame(rows, schemas.PLAYS)


def test_quality_report_counts(spark):
    got = {r["rule"]: (r["rows"], r["share"]) for r in plays_quality_report(_feed(spark)).collect()}
    counts = {k: v[0] for k, v in got.items()}
    assert counts == {
        "repeated_delivery": 1,
        "corrected_play": 1,
        "named_without_id": 1,
        "name_untrimmed": 1,
        "dropback_without_epa": 1,
        "dropback_without_team": 1,
        "late_delivery": 1,
    }
    assert abs(got["late_delivery"][1] - 1 / 8) < 1e-12


def test_late_play_audit(spark):
    got = {r["game_id"]: r for r in late_play_audit(_feed(spark)).collect()}
    g1 = got["g1"]
    assert (g1["deliveries"], g1["plays"], g1["late_rows"], g1["corrected_plays"]) == (5, 3, 1, 1)
    assert g1["max_delay_seconds"] == 2 * 86400
    g2 = got["g2"]
    # Exactly 24 hours after the first delivery is not late.
    assert (g2["late_rows"], g2["max_delay_seconds"]) == (0, 86400)


def test_quarantine_reasons_in_order(spark):
    rows = [
        _row(spark, "g1", 1, T0),
        _row(spark, "g1", 2, T0, season=1999, week=30),
        _row(spark, "g1", 3, T0, week=0),
        _row(spark, "g1", 4, T0, season_type="PRE"),
        _row(spark, "g1", 5, T0, sack=2),
        _row(spark, "g1", 6, T0, touchdown=None),
    ]
    good, bad = split_bad_plays(spark.createDataFrame(rows, schemas.PLAYS))
    assert {r["play_id"]: r["reason"] for r in bad.collect()} == {2: "season", 3: "week", 4: "season_type", 5: "flag"}
    assert sorted(r["play_id"] for r in good.collect()) == [1, 6]


def test_values_cut_by_a_type_change_are_set_aside(spark, scratch):
    rows = [_row(spark, "g1", n, T0) for n in range(1, 5)]
    # Made-up feed: flags arrive as fractions and weeks as decimals.
    received = spark.createDataFrame(rows, schemas.PLAYS).withColumns({
        "sack": F.when(F.col("play_id") == 2, 0.5).when(F.col("play_id") == 3, float("nan")).otherwise(1.0),
        "week": (F.col("week") + F.when(F.col("play_id") == 4, 0.25).otherwise(0)).cast("decimal(10,2)"),
    })
    received.write.parquet(f"{scratch}/plays.parquet")
    found = {r.play_id: r.reason for r in jobs.quarantine_bad_plays_job(spark, scratch).collect()}
    assert found == {2: "flag", 4: "week"}
    read = read_merged(spark, f"{scratch}/plays.parquet", schemas.PLAYS, lost="lost").orderBy("play_id").collect()
    assert [r.sack for r in read] == [1, None, None, 1] and [r.lost for r in read] == [{}, {"sack": "0.5"}, {}, {"week": "1.25"}]


def test_a_hot_group_of_copies(spark):
    from passlens.sources.curation import current_plays

    # Made-up feed: one play delivered 3000 times is a third of all rows.
    base = plays_df(spark).first().asDict()
    names = schemas.PLAYS.fieldNames()

    def row(game, play, at):
        d = dict(base, game_id=game, play_id=play, play_seq=play, ingested_at=at, passer_player_id="p9")
        return tuple(d[f] for f in names)

    hot = [row("g1", 1, T0)] * 3000
    rest = [row(f"g{2 + i % 50}", i, T0 + dt.timedelta(seconds=i)) for i in range(6000)]
    feed = spark.createDataFrame(hot + rest, schemas.PLAYS).repartition(16)
    got = {r["rule"]: r["rows"] for r in plays_quality_report(feed).collect()}
    assert got["repeated_delivery"] == 2999 and got["corrected_play"] == 0
    audit = {r["game_id"]: r for r in late_play_audit(feed).collect()}
    assert (audit["g1"]["deliveries"], audit["g1"]["plays"]) == (3000, 1)
    assert current_plays(feed).count() == 6001
