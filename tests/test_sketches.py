"""Approximate quantiles and distinct counts stay within their bounds."""

from __future__ import annotations

import math

import numpy as np

from passlens.plans import jobs


def test_quantiles_are_within_one_percent_in_rank(spark, sf001):
    got = jobs.approx_epa_quantiles_job(spark, sf001).toPandas()
    exact = jobs.dropbacks_job(spark, sf001).select("season", "season_type", "epa").toPandas()
    for (season, stype), group in exact.groupby(["season", "season_type"]):
        values = np.sort(group.epa.values)
        n = len(values)
        rows = got[(got.season == season) & (got.season_type == stype)]
        assert len(rows) == 5 and set(rows.n) == {n}
        for _, r in rows.iterrows():
            target = math.ceil(r.q * n)
            lo = np.searchsorted(values, r.epa, side="left") + 1
            hi = np.searchsorted(values, r.epa, side="right")
            # Some rank at which the value sits lies within 0.01 n of the target.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_passers_within_five_percent(spark, sf001):
    got = jobs.approx_distinct_passers_job(spark, sf001).toPandas()
    exact = jobs.dropbacks_job(spark, sf001).toPandas()
    truth = exact.groupby(["season", "season_type", "week"]).agg(
        dropbacks=("epa", "size"), passers=("passer_player_id", "nunique")
    )
    merged = got.set_index(["season", "season_type", "week"]).join(truth, rsuffix="_exact")
    assert len(merged) == len(truth)
    assert (merged.dropbacks == merged.dropbacks_exact).all()
    allowed = np.maximum(0.05 * merged.passers_exact, 1)
    assert ((merged.passers - merged.passers_exact).abs() <= allowed).all()
