"""The ridge fit against a direct solve, and the completion model on data
with a known signal."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from passlens import schemas
from passlens.operators import adjustment
from passlens.operators.adjustment import opponent_adjusted_epa
from passlens.operators.completion import expected_completion

from edge_fixture import plays_df


def _made_up_dropbacks(spark, n=600, seed=3):
    rng = random.Random(seed)
    passers = [f"P.{i}" for i in range(9)]
    defenses = [f"D{i}" for i in range(5)]
    skill = {p: rng.gauss(0, 0.3) for p in passers}
    rows = []
    for i in range(n):
        p = rng.choice(passers[:-1]) if i % 40 else passers[-1]  # one passer with very few plays
        d = rng.choice(defenses)
        rows.append((p, d, "AAA", 0.1 + skill[p] + rng.gauss(0, 1.0)))
    return spark.createDataFrame(rows, "passer_player_name string, defteam string, posteam string, epa double")


def _direct_solve(pdf, lam):
    qbs, ds = sorted(pdf.passer_player_name.unique()), sorted(pdf.defteam.unique())
    qi, di = {q: i for i, q in enumerate(qbs)}, {d: i for i, d in enumerate(ds)}
    x = np.zeros((len(pdf), 1 + len(qbs) + len(ds)))
    x[:, 0] = 1
    x[np.arange(len(pdf)), 1 + pdf.passer_player_name.map(qi).values] = 1
    x[np.arange(len(pdf)), 1 + len(qbs) + pdf.defteam.map(di).values] = 1
    pen = np.full(x.shape[1], lam)
    pen[0] = 0
    beta = np.linalg.solve(x.T @ x + np.diag(pen), x.T @ pdf.epa.values)
    return beta[0], dict(zip(qbs, beta[1 : 1 + len(qbs)]))


def test_adjusted_epa_equals_the_direct_minimiser(spark):
    rows = _made_up_dropbacks(spark)
    got = {r["QB"]: r for r in opponent_adjusted_epa(rows).collect()}
    m, effects = _direct_solve(rows.toPandas(), 25.0)
    assert set(got) == set(effects)
    for qb, a in effects.items():
        assert abs(got[qb]["passer_effect"] - a) < 1e-9
        assert abs(got[qb]["adjusted_epa_per_play"] - (m + a)) < 1e-9
    pdf = rows.toPandas()
    raw = pdf.groupby("passer_player_name").epa.mean()
    assert all(abs(got[q]["raw_epa_per_play"] - raw[q]) < 1e-12 for q in raw.index)


def test_adjusted_epa_with_thousands_of_defenses(spark, monkeypatch):
    monkeypatch.setattr(adjustment, "BROADCAST_DEFENSES", 10)
    rng = np.random.default_rng(4)
    n, passers, defenses = 60_000, 500, 2000
    q, d = rng.integers(0, passers, n), rng.integers(0, defenses, n)
    pdf = pd.DataFrame({"passer_player_name": q, "defteam": d, "posteam": "AAA", "epa": rng.normal(0, 1, n) + 0.3 * np.sin(q) - 0.2 * np.cos(d)})
    pdf = pdf.astype({"passer_player_name": str, "defteam": str})
    m, effects = _direct_solve(pdf, 25.0)
    got = {r["QB"]: r["adjusted_epa_per_play"] for r in opponent_adjusted_epa(spark.createDataFrame(pdf)).collect()}
    assert len(got) == passers and max(abs(got[q] - m - a) for q, a in effects.items()) < 1e-6


def test_adjusted_epa_of_no_rows_is_empty(spark):
    rows = _made_up_dropbacks(spark).limit(0)
    out = opponent_adjusted_epa(rows)
    assert out.count() == 0 and out.columns == ["QB", "dropbacks", "raw_epa_per_play", "passer_effect", "adjusted_epa_per_play"]


def test_completion_model_learns_depth(spark):
    # Made-up passes whose completion chance falls with air distance.
    rng = random.Random(11)
    base = plays_df(spark).first().asDict()
    rows = []
    for i in range(4000):
        air = rng.uniform(-5, 40)
        p = 1 / (1 + np.exp(-(2.0 - 0.12 * air)))
        d = dict(base)
        d.update(
            game_id=f"2025_01_G{i % 200}", play_id=i, play_seq=i, pass_attempt=1, sack=0, qb_scramble=0,
            air_yards=float(round(air)), complete_pass=int(rng.random() < p), time_to_throw=None,
        )
        rows.append(tuple(d[f] for f in schemas.PLAYS.fieldNames()))
    # Odd rows that are not thrown passes and must not be scored: a sack, a
    # scramble, a pass without an air distance and one without an outcome.
    odd = [
        dict(sack=1, air_yards=None, complete_pass=0),
        dict(qb_scramble=1, pass_attempt=0, air_yards=None, complete_pass=0),
        dict(air_yards=None, complete_pass=1),
        dict(air_yards=5.0, complete_pass=None),
    ]
    for j, changes in enumerate(odd):
        d = dict(base)
        d.update(game_id="2025_01_ODD", play_id=100000 + j, play_seq=100000 + j, pass_attempt=1, sack=0, qb_scramble=0)
        d.update(changes)
        rows.append(tuple(d[f] for f in schemas.PLAYS.fieldNames()))
    scored = expected_completion(spark.createDataFrame(rows, schemas.PLAYS)).toPandas()
    assert not (scored.game_id == "2025_01_ODD").any()
    assert len(scored) == 4000
    held = scored[scored.held_out]
    assert 0 < len(held) < len(scored)
    y, cp = held.complete_pass.values, held.cp.clip(1e-9, 1 - 1e-9).values
    model_loss = -np.mean(y * np.log(cp) + (1 - y) * np.log(1 - cp))
    rate = scored[~scored.held_out].complete_pass.mean()
    base_loss = -np.mean(y * np.log(rate) + (1 - y) * np.log(1 - rate))
    assert model_loss < base_loss - 0.05
    assert np.allclose(scored.cpoe, 100 * (scored.complete_pass - scored.cp))


def test_adjusted_epa_on_the_test_tables_equals_the_direct_minimiser(spark, sf001):
    from passlens.plans import jobs

    from compare import duckdb_result

    rows = duckdb_result(
        sf001,
        """
        WITH c AS (SELECT * FROM plays
          QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1)
        SELECT passer_player_name, defteam, epa FROM c
        WHERE (pass_attempt = 1 OR qb_scramble = 1) AND passer_player_name IS NOT NULL AND epa IS NOT NULL
          AND season = 2025 AND season_type = 'REG' AND week BETWEEN 1 AND 18
          AND posteam IS NOT NULL AND defteam IS NOT NULL
        """,
    )
    m, effects = _direct_solve(rows, 25.0)
    got = {r["QB"]: r for r in jobs.opponent_adjusted_epa_job(spark, sf001).collect()}
    assert set(got) == set(effects)
    for qb, a in effects.items():
        assert abs(got[qb]["passer_effect"] - a) < 1e-6
        assert abs(got[qb]["adjusted_epa_per_play"] - (m + a)) < 1e-6
        assert got[qb]["dropbacks"] == int((rows.passer_player_name == qb).sum())
