"""The most alike seasons of other passers.

A nearest-neighbour search that compares no row with all others. The space
of the measures is cut into cells, and a row is compared with the rows of
its own cell and of those around it. Any row it misses that way is farther
away than a cell is wide, so its nearest rows are settled once enough of
them lie within that distance. Rows that are not settled, which are those
in thinly filled regions, go on with cells twice as wide.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passlens.sources.checkpoints import materialize

KEY = ["season", "QB", "Team"]
PROFILE = ("epa_per_play", "success_rate", "cpoe", "completion_pct", "air_yards")
DIGITS = 6  # decimals of a distance


def _representatives(points: DataFrame, k: int, axes: Sequence[str]) -> DataFrame:
    """Of rows with equal values, those that can be among the ``k`` nearest
    of anybody: the first ones, with at most ``k`` of the same name."""
    same_name = Window.partitionBy(*axes, "QB").orderBy(*KEY)
    same_place = Window.partitionBy(*axes).orderBy(*KEY) if axes else Window.partitionBy(F.lit(0)).orderBy(*KEY)
    few = points.withColumn("_n", F.row_number().over(same_name)).where(F.col("_n") <= k)
    return few.withColumn("_n", F.row_number().over(same_place)).where(F.col("_n") <= 2 * k).drop("_n")


def _neighbours(rows: DataFrame, others: DataFrame, axes: Sequence[str], width: float) -> DataFrame:
    """Pairs of rows of different names in the same or adjoining cells, with
    their distance."""
    cell = lambda a: F.floor(F.col(a) / width)
    asking = rows.select(*KEY, *axes)
    for a in axes:
        asking = asking.withColumn(f"near_{a}", F.explode(F.array(*[cell(a) + step for step in (-1, 0, 1)])))
    there = others.select(
        *[F.col(c).alias(f"similar_{c}") for c in KEY], *[F.col(a).alias(f"other_{a}") for a in axes], *[cell(a).alias(f"cell_{a}") for a in axes]
    )
    apart: Column = reduce(Column.__add__, [F.pow(F.col(a) - F.col(f"other_{a}"), 2) for a in axes], F.lit(0.0))
    meet = [F.col(f"near_{a}") == F.col(f"cell_{a}") for a in axes] + [F.col("QB") != F.col("similar_QB")]
    pairs = asking.join(there, reduce(Column.__and__, meet))
    return pairs.select(*KEY, *[f"similar_{c}" for c in KEY], F.round(F.sqrt(apart), DIGITS).alias("distance"))


def similar_passer_seasons(summary: DataFrame, k: int = 5, measures: Sequence[str] = PROFILE) -> DataFrame:
    """For each summary row its ``k`` nearest rows of other passer names,
    from rank 1.

    Measures are divided by their population standard deviation over all
    rows; one that never varies is left out, as are rows that lack a
    measure. Equal distances go by season, name and team. With fewer than
    ``k`` rows of other names there are fewer ranks."""
    known = materialize(summary.dropna(subset=list(measures)).select(*KEY, *measures))
    shape = known.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.stddev_pop(m).alias(f"sd_{m}") for m in measures], *[(F.max(m) - F.min(m)).alias(f"range_{m}") for m in measures],
    ).first()
    axes = [m for m in measures if shape[f"range_{m}"]]
    points = known.select(*KEY, *[(F.col(a) / shape[f"sd_{a}"]).alias(a) for a in axes])
    others = materialize(_representatives(points, k, axes))
    farthest = math.sqrt(sum((shape[f"range_{a}"] / shape[f"sd_{a}"]) ** 2 for a in axes)) + 1e-3
    # About as wide as the distance to the k-th nearest row where rows are dense.
    width = min(farthest, 2 * (k / max(k, shape["rows"])) ** (1 / max(1, len(axes))))
    nearest = Window.partitionBy(*KEY).orderBy("distance", *[f"similar_{c}" for c in KEY])
    settled: list[DataFrame] = []
    while True:
        last = width >= farthest
        pairs = _neighbours(points, others, axes, width)
        if not last:
            # Rows beyond the adjoining cells are at least this far away.
            pairs = pairs.where(F.col("distance") < width - 10.0**-DIGITS)
        ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        if last:
            settled.append(ranked)
            break
        complete = materialize(ranked.withColumn("_found", F.max("rank").over(Window.partitionBy(*KEY))).where(F.col("_found") == k))
        settled.append(complete.drop("_found"))
        points = materialize(points.join(complete.where("rank = 1"), KEY, "left_anti"))
        if points.isEmpty():
            break
        width *= 2
    return reduce(DataFrame.union, settled).select(*KEY, "rank", *[f"similar_{c}" for c in KEY], "distance")
