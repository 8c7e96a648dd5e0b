"""Approximate distributions and counts with mergeable sketches.

Both sketches are built per map task and merged after the shuffle, so a
hot group costs one small sketch per task, never a gathered list of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# percentile_approx guarantees a rank error of at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def approx_epa_quantiles(
    dropbacks: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """EPA quantiles per season and season type, with the exact group size."""
    qs = [float(q) for q in quantiles]
    out = dropbacks.groupBy("season", "season_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("epa", qs, int(accuracy)).alias("_values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("epa"))
    return out.select("season", "season_type", "n", F.inline(pairs)).select(
        "season", "season_type", "q", "n", "epa"
    )


def approx_distinct_passers(dropbacks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per season, season type and week: the exact dropback count and an
    estimate of the distinct passer ids."""
    return dropbacks.groupBy("season", "season_type", "week").agg(
        F.count(F.lit(1)).alias("dropbacks"),
        F.approx_count_distinct("passer_player_id", rsd).alias("passers"),
    )
