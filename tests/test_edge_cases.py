"""The summary and its views on the hand-checked edge-case feed."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from passlens import schemas
from passlens.operators import league, records
from passlens.plans.summary import passer_summary
from passlens.sources.curation import current_plays
from passlens.sources.tables import conform_schema, read_rosters

from edge_fixture import EXPECTED_SUMMARY, plays_df, rosters_df, schedules_df, teams_df


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), abs_tol=1e-12)
    return a == b


def _assert_rows(got, expected):
    got = sorted(got, key=lambda r: tuple(str(x) for x in r))
    expected = sorted(expected, key=lambda r: tuple(str(x) for x in r))
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


@pytest.fixture(scope="module")
def tables(spark):
    return plays_df(spark), schedules_df(spark), rosters_df(spark), teams_df(spark)


@pytest.fixture(scope="module")
def summary(tables):
    plays, schedules, rosters, teams = tables
    return passer_summary(current_plays(plays), schedules, rosters, teams, seasons=[2025], min_attempts=1).cache()


def test_summary_matches_hand_derived_rows(summary):
    assert summary.columns == schemas.SUMMARY.fieldNames()
    assert [f.dataType for f in summary.schema] == [f.dataType for f in schemas.SUMMARY]
    _assert_rows([tuple(r) for r in summary.collect()], EXPECTED_SUMMARY)


def test_rounding_tie_goes_to_even(summary):
    # A.Ace/AAA averages exactly 0.125 EPA per play.
    row = summary.where((F.col("QB") == "A.Ace") & (F.col("Team") == "AAA")).first()
    assert row["epa_per_play"] == 0.12


def test_empty_season_list_is_rejected(tables):
    plays, schedules, rosters, teams = tables
    with pytest.raises(ValueError):
        passer_summary(current_plays(plays), schedules, rosters, teams, seasons=[])


def test_nobody_qualifies_keeps_schema(tables):
    plays, schedules, rosters, teams = tables
    out = passer_summary(current_plays(plays), schedules, rosters, teams, seasons=[2025], min_attempts=1000)
    assert out.count() == 0
    assert out.columns == schemas.SUMMARY.fieldNames()


def test_postseason_defaults_to_five_attempts_and_any_week(tables):
    plays, schedules, rosters, teams = tables
    out = passer_summary(current_plays(plays), schedules, rosters, teams, seasons=[2025], game_type="postseason")
    assert out.count() == 0
    out = passer_summary(
        current_plays(plays), schedules, rosters, teams, seasons=[2025], game_type="postseason", min_attempts=1
    )
    rows = out.collect()
    assert [(r["QB"], r["Team"], r["attempts"], r["post_record"]) for r in rows] == [("A.Ace", "CCC", 1, "0-1")]


def test_both_game_types_apply_the_week_range(tables):
    plays, schedules, rosters, teams = tables
    out = passer_summary(
        current_plays(plays), schedules, rosters, teams, seasons=[2025], game_type="both", min_attempts=1
    )
    ccc = out.where((F.col("QB") == "A.Ace") & (F.col("Team") == "CCC")).first()
    # The week-19 postseason play is outside weeks 1-18.
    assert ccc["attempts"] == 1
    wide = passer_summary(
        current_plays(plays), schedules, rosters, teams, seasons=[2025], game_type="both", weeks=(1, 22), min_attempts=1
    )
    assert wide.where((F.col("QB") == "A.Ace") & (F.col("Team") == "CCC")).first()["attempts"] == 2


def test_records_do_not_depend_on_weeks(tables):
    plays, schedules, rosters, teams = tables
    narrow = passer_summary(
        current_plays(plays), schedules, rosters, teams, seasons=[2025], weeks=(1, 1), min_attempts=1
    )
    row = narrow.where((F.col("QB") == "A.Ace") & (F.col("Team") == "AAA")).first()
    assert (row["reg_record"], row["post_record"]) == ("2-0-1", "0-1")


def test_starters_and_results(spark, tables):
    plays, schedules, _, _ = tables
    starters = records.game_starters(records.game_attempts(current_plays(plays)))
    got = {(r["week"], r["posteam"]): (r["QB"], r["attempts"]) for r in starters.collect()}
    # The week-2 BBB tie (one attempt each) goes to the lower name.
    assert got[(2, "BBB")] == ("C.Cole", 1)
    assert got[(1, "AAA")] == ("A.Ace", 2)
    results = records.passer_records(current_plays(plays), schedules)
    got = {(r["QB"], r["season_type"]): (r["wins"], r["losses"], r["ties"], r["record"]) for r in results.collect()}
    assert got == {
        ("A.Ace", "REG"): (2, 0, 1, "2-0-1"),
        ("A.Ace", "POST"): (0, 1, 0, "0-1"),
        ("C.Cole", "REG"): (0, 1, 1, "0-1-1"),
    }


def test_snapshot_leaders_and_averages(spark, summary):
    snap = league.league_snapshot(summary).first()
    assert snap["qualifying_rows"] == 5
    assert round(snap["avg_epa_per_play"], 3) == -0.026
    leaders = {r["metric"]: (r["QB"], r["Team"]) for r in league.league_leaders(summary).collect()}
    assert leaders == {
        "epa_per_play": ("B.Back", "AAA"),
        "cpoe": ("A.Ace", "CCC"),
        "touchdowns": ("A.Ace", "AAA"),
        "success_rate": ("A.Ace", "CCC"),
    }


def test_leaders_of_an_all_null_metric_and_of_nothing(spark, summary):
    nulled = summary.withColumn("cpoe", F.lit(None).cast("double"))
    rows = {r["metric"]: r for r in league.league_leaders(nulled).collect()}
    assert rows["cpoe"]["QB"] == "N/A" and rows["cpoe"]["value"] is None and rows["cpoe"]["season"] is None
    assert league.league_leaders(summary.limit(0)).count() == 0


def test_accuracy_view(spark, summary):
    points = league.accuracy_points(summary)
    assert {r["QB"] for r in points.collect()} == {"A.Ace", "B.Back", "C.Cole"}
    centre = league.accuracy_summary(points).first()
    assert math.isclose(centre["cpoe_mean"], 1.25) and math.isclose(centre["epa_mean"], -0.1575)
    quads = {(r["QB"], r["Team"]): r["quadrant"] for r in league.accuracy_quadrants(points).collect()}
    assert quads == {
        ("A.Ace", "AAA"): "efficient_only",
        ("A.Ace", "CCC"): "accurate_and_efficient",
        ("B.Back", "AAA"): "accurate_and_efficient",
        ("C.Cole", "BBB"): "neither",
    }


def test_ranking_order_labels_and_sides(spark, summary):
    ranked = league.epa_ranking(summary).orderBy("rank").collect()
    assert [r["QB"] for r in ranked] == ["B.Back", "D.Dunn", "A.Ace", "A.Ace", "C.Cole"]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    assert ranked[2]["label"] == "A.Ace  ·  CCC  (2-0-1)"
    assert ranked[0]["side"] == "above" and ranked[-1]["side"] == "below"


# --- schema variants -------------------------------------------------------------------


def test_pressure_flag_variants(spark):
    numeric = spark.createDataFrame([(1.0,), (0.0,), (2.0,), (float("nan"),), (None,)], "was_pressure double")
    got = [r[0] for r in conform_schema(numeric, schemas.PLAYS).select("was_pressure").collect()]
    assert got == [True, False, False, None, None]
    text = spark.createDataFrame([("True",), ("1",)], "was_pressure string")
    assert [r[0] for r in conform_schema(text, schemas.PLAYS).select("was_pressure").collect()] == [None, None]
    absent = conform_schema(spark.createDataFrame([(1,)], "season int"), schemas.PLAYS)
    assert absent.columns == schemas.PLAYS.fieldNames() and absent.first()["was_pressure"] is None


def test_nan_becomes_null_and_types_are_cast(spark):
    raw = spark.createDataFrame([(float("nan"), 3, 1.0)], "epa double, week long, pass_attempt double")
    row = conform_schema(raw, schemas.PLAYS).first()
    assert row["epa"] is None and row["week"] == 3 and row["pass_attempt"] == 1


def test_missing_game_type_is_postseason(spark):
    games = schedules_df(spark, [(2025, 20, None, "AAA", "BBB", 1, 2)])
    assert records.completed_games(games).first()["season_type"] == "POST"


def test_duplicated_team_repeats_rows(spark, tables):
    plays, schedules, rosters, _ = tables
    teams = teams_df(spark, [("AAA", "logo/aaa.png", "#1"), ("AAA", "logo/aaa2.png", "#2")])
    out = passer_summary(current_plays(plays), schedules, rosters, teams, seasons=[2025], min_attempts=1)
    assert out.where(F.col("Team") == "AAA").count() == 4


def test_null_roster_id_and_missing_rosters(spark, tables, scratch):
    plays, schedules, _, teams = tables
    rosters = rosters_df(spark, [(None, 2025, 1, "QB", "img/none.png"), ("p1", 2025, 2, "QB", "img/p1.png")])
    out = passer_summary(current_plays(plays), schedules, rosters, teams, seasons=[2025], min_attempts=1)
    assert {r["headshot_url"] for r in out.where(F.col("player_id").isNull()).collect()} <= {""}
    missing = read_rosters(spark, f"{scratch}/no_such_table")
    assert missing.count() == 0 and missing.columns == schemas.ROSTERS.fieldNames()
    out = passer_summary(current_plays(plays), schedules, missing, teams, seasons=[2025], min_attempts=1)
    assert {r["headshot_url"] for r in out.collect()} == {""}


def test_two_ids_sharing_a_name(spark):
    rows = [
        (1, 2025, 1, "REG", "AAA", "X.Same", "id-b", 1, 0, 1.0, 1.0, 1.0, 1, 0, 0, 0, False, 2.0),
        (2, 2025, 1, "REG", "AAA", "X.Same", "id-a", 1, 0, 1.0, 1.0, 1.0, 1, 0, 0, 0, False, 2.0),
    ]
    out = passer_summary(
        current_plays(plays_df(spark, rows)), schedules_df(spark), rosters_df(spark), teams_df(spark),
        seasons=[2025], min_attempts=1,
    ).first()
    # The id of the earliest play wins, not the lowest id.
    assert out["attempts"] == 2 and out["player_id"] == "id-b"


def test_percentiles_skip_nulls_and_share_ties(spark, summary):
    got = {(r["QB"], r["Team"]): (r["epa_per_play_pct"], r["cpoe_pct"]) for r in league.passer_percentiles(summary).collect()}
    assert got == {
        ("C.Cole", "BBB"): (0.0, 0.0),
        ("A.Ace", "AAA"): (0.25, 1 / 3),
        ("A.Ace", "CCC"): (0.5, 1.0),
        ("B.Back", "AAA"): (0.75, 2 / 3),
        ("D.Dunn", "BBB"): (0.75, None),
    }
