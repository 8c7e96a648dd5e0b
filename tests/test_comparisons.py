"""Similar seasons, ranking certainty, model CPOE, win probability, resolved
ids, restated games and saved selections on small rows built here."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from passlens import schemas
from passlens.operators import certainty, completion, similarity
from passlens.plans import jobs, restatement
from passlens.plans.selections import Selection, saved_selections

START = datetime(2024, 9, 8, 13)
PROFILE = "season int, QB string, Team string, " + ", ".join(f"{m} double" for m in similarity.PROFILE)


def plays(spark, rows: list[dict], schema=schemas.PLAYS):
    """Play rows with the given columns; the key and time default to a new play."""
    base = {"game_id": "g", "season": 2024, "week": 1, "season_type": "REG", "posteam": "AAA", "pass_attempt": 1, "epa": 0.5}
    full = [{"play_id": n, "play_seq": n, "ingested_at": START + timedelta(seconds=n)} | base | r for n, r in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in full], schema)


def nearest_by_hand(rows: list[tuple], k: int) -> set[tuple]:
    values = np.array([r[3:] for r in rows], float)
    spread = values.std(axis=0)
    scaled = values[:, spread > 0] / spread[spread > 0]
    found = set()
    for i, row in enumerate(rows):
        apart = np.sqrt(((scaled - scaled[i]) ** 2).sum(axis=1)).round(6)
        order = sorted((apart[j], *rows[j][:3]) for j in range(len(rows)) if rows[j][1] != row[1])
        found |= {(*row[:3], n, *near[1:], float(near[0])) for n, near in enumerate(order[:k], 1)}
    return found


@pytest.mark.parametrize("kind", ["spread", "tied", "hot", "one value", "few"])
def test_similar_seasons_equal_all_pairs(spark, kind):
    rng = np.random.default_rng(3)
    n = 4 if kind == "few" else 500
    # A heavy tail leaves rows alone far from all others; whole numbers make many ties.
    values = {"spread": rng.standard_t(2, (n, 5)).round(2), "tied": rng.integers(0, 3, (n, 5)) * 1.0, "one value": np.ones((n, 5))}.get(kind, rng.normal(size=(n, 5)).round(2))
    if kind == "hot":
        values[: n // 3] = values[0]
    names = rng.integers(0, n // 8 + 2, n)
    names[: n // 3] = 1
    rows = [(2016 + i % 10, f"Q{q}", f"T{i}", *map(float, v)) for i, (q, v) in enumerate(zip(names, values))]
    found = similarity.similar_passer_seasons(spark.createDataFrame([*rows, (2020, "Q0", "T", None, 1.0, 1.0, 1.0, 1.0)], PROFILE)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == nearest_by_hand(rows, 5)


def test_certainty_of_a_ranking(spark):
    rng = np.random.default_rng(2)
    rows = [
        {"game_id": f"g{g}", "passer_player_name": f"Q{q}", "posteam": "AAA", "epa": round(float(rng.normal(q * 0.04, 1)), 3)}
        for q in range(4) for g in range(12) for _ in range(15)
    ] + [{"passer_player_name": "Q9", "epa": 9.0}, {"passer_player_name": "Q0", "posteam": None, "epa": 99.0}]
    dropbacks = plays(spark, rows)
    found = certainty.epa_ranking_certainty(dropbacks).orderBy("QB").collect()
    assert found == certainty.epa_ranking_certainty(dropbacks.repartition(7)).orderBy("QB").collect()
    assert [(r.QB, r.games, r.dropbacks) for r in found] == [(f"Q{q}", 12, 180) for q in range(4)]
    assert sum(r.best_share for r in found) == pytest.approx(1)
    totals = {}
    for r in found:
        games = np.zeros(12)
        for p in rows[:-2]:
            if p["passer_player_name"] == r.QB:
                games[int(p["game_id"][1:])] += p["epa"]
        means = rng.choice(games, (200_000, 12)).sum(axis=1) / 180
        low, high = np.quantile(means, (0.015, 0.035)), np.quantile(means, (0.965, 0.985))
        assert low[0] < r.epa_low < low[1] and high[0] < r.epa_high < high[1]
        assert r.epa_per_play == pytest.approx(games.sum() / 180)
        totals[r.QB] = means
    best = np.argmax(np.array(list(totals.values())), axis=0)
    assert all(abs(r.best_share - (best == i).mean()) < 0.02 for i, r in enumerate(found))


def test_equal_passers_share_the_best_place(spark):
    rows = [{"game_id": f"g{g}", "passer_player_name": q, "epa": 0.25} for q in "ab" for g in range(3) for _ in range(2)]
    found = certainty.epa_ranking_certainty(plays(spark, rows), min_attempts=1, resamples=50).collect()
    assert [(r.epa_low, r.epa_high, r.best_share) for r in found] == [(0.25, 0.25, 0.5)] * 2
    assert certainty.epa_ranking_certainty(plays(spark, rows), min_attempts=99).count() == 0


def test_completion_model_beats_the_base_rate(spark, data_root):
    found = jobs.model_cpoe_by_passer_job(spark, os.path.join(data_root, "sf0.1")).toPandas()
    share = (found.completion_pct * found.passes).sum() / found.passes.sum()
    base = -share * math.log(share) - (1 - share) * math.log(1 - share)
    assert found.passes.sum() > 10_000
    assert (found.log_loss * found.passes).sum() / found.passes.sum() < 0.85 * base
    assert np.allclose(found.model_cpoe, 100 * (found.completion_pct - found.expected_completion))


def test_every_pass_gets_an_expectation(spark):
    context = spark.createDataFrame([("g", 1, 2.0), ("g", 1, 2.0), ("g", 2, None)], "game_id string, play_id long, separation double")
    thrown = {"passer_player_name": "Q", "air_yards": 5.0, "complete_pass": 1}
    one_game = plays(spark, [thrown, thrown, thrown | {"air_yards": None}, thrown | {"passer_player_name": None}])
    (row,) = completion.model_cpoe_by_passer(one_game, context).collect()
    assert (row.passes, row.expected_completion, row.feed_cpoe) == (2, 0.5, None)
    games = plays(spark, [thrown | {"game_id": f"g{i}"} for i in range(20)])
    (row,) = completion.model_cpoe_by_passer(games, context).collect()
    assert row.passes == 20 and 0.99 < row.expected_completion < 1 and math.isfinite(row.log_loss)


def test_a_published_table_is_continued(spark, scratch):
    late = START + timedelta(hours=30)
    first = [{"passer_player_name": "A", "play_id": 1, "epa": 1.0}, {"passer_player_name": "B", "play_id": 2}, {"game_id": "h", "week": 2, "passer_player_name": "A"}]
    later = [
        {"passer_player_name": "A", "play_id": 1, "epa": 3.0, "ingested_at": late}, {"passer_player_name": "A", "play_id": 9, "epa": 1.0, "ingested_at": late},
        {"passer_player_name": "C", "play_id": 2, "posteam": None, "ingested_at": late},
    ]
    table = f"{scratch}/games"
    assert restatement.restated_games(restatement.publish_games(spark, plays(spark, first), table)).isEmpty()
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(table) for f in names}
    before = files()
    restatement.publish_games(spark, plays(spark, first).union(plays(spark, first)), table)
    assert files() == before
    found = restatement.restated_games(restatement.publish_games(spark, plays(spark, first + later), table)).collect()
    assert {tuple(r) for r in found} == {
        ("g", "A", "AAA", 2, 1, 2, 1.0, 4.0), ("g", "B", "AAA", 1, 1, 0, 0.5, None), ("g", "C", None, 1, 0, 1, None, 0.5),
    }
    kept = {f: t for f, t in before.items() if "week=2" in f}
    assert kept.items() <= files().items()


def test_selections_do_not_depend_on_each_other(spark):
    rows = [{"passer_player_name": q, "season": s, "epa": e} for q, e in (("A", 0.1), ("B", 0.3)) for s in (2023, 2024) for _ in range(6)]
    schedule = spark.createDataFrame([], schemas.SCHEDULES)
    both, one = Selection("both", (2023, 2024), min_attempts=5), Selection("one", (2024,), min_attempts=5, metric="cpoe")
    nobody = Selection("nobody", (2024,), min_attempts=500)
    found = saved_selections(plays(spark, rows), schedule, [both, nobody, one]).orderBy("selection", "rank").collect()
    assert [(r.selection, r["rank"], r.season, r.QB, r.value) for r in found] == [
        ("both", 1, 2023, "B", 0.3), ("both", 2, 2024, "B", 0.3), ("both", 3, 2023, "A", 0.1), ("both", 4, 2024, "A", 0.1), ("one", 1, 2024, "A", None), ("one", 2, 2024, "B", None),
    ]
    assert found[0].label == "B  ·  AAA  (—)  2023" and found[4].label == "A  ·  AAA  (—)" and found[0].league_average == pytest.approx(0.2)
    assert saved_selections(plays(spark, rows), schedule, [one]).orderBy("rank").collect() == found[4:]
    with pytest.raises(ValueError, match="no seasons"):
        Selection("empty", ())
    with pytest.raises(ValueError, match="own name"):
        saved_selections(plays(spark, rows), schedule, [one, one])
