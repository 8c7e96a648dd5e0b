"""Opponent-adjusted EPA: passer and defense effects fitted jointly.

The model is ``epa ~ m + a[passer] + d[defense]`` with a ridge penalty
``lam * (sum a^2 + sum d^2)`` and an unpenalised intercept ``m``. Its
minimiser solves the normal equations. The passer effects are eliminated
exactly (each one depends only on its own plays, the intercept and the
defenses it faced), which leaves a small symmetric positive definite system
in the intercept and the defense effects. That system is solved by
conjugate gradients with a diagonal preconditioner.

All sums over plays are first reduced to one cell per (passer, defense):
the number of dropbacks and the sum of their EPA. Each step of the solver
multiplies the reduced matrix with a vector by two aggregations over the
cells (defenses to passers, passers back to defenses). The vectors are
columns of a table with one row per defense; only their sums and the
intercept reach the driver. No pair of defenses per passer is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passlens.sources.checkpoints import materialize

RIDGE_PENALTY = 25.0
TOLERANCE = 1e-10  # of the remaining error, relative to the right side
MOST_STEPS = 500
BROADCAST_DEFENSES = 100_000  # rows of two numbers each; larger tables are joined by a shuffle

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("QB", T.StringType()),
        T.StructField("dropbacks", T.LongType()),
        T.StructField("raw_epa_per_play", T.DoubleType()),
        T.StructField("passer_effect", T.DoubleType()),
        T.StructField("adjusted_epa_per_play", T.DoubleType()),
    ]
)


def effect_cells(dropbacks: DataFrame) -> DataFrame:
    """Dropbacks reduced to (QB, defteam) cells with a count and an EPA sum;
    rows without a team or an opponent are left out."""
    rows = dropbacks.where(F.col("posteam").isNotNull() & F.col("defteam").isNotNull() & F.col("epa").isNotNull())
    return rows.groupBy(F.col("passer_player_name").alias("QB"), "defteam").agg(
        F.count(F.lit(1)).alias("n"), F.sum("epa").alias("s")
    )


def _by_passer() -> Window:
    return Window.partitionBy("QB")


def _faced(cells: DataFrame, defenses: DataFrame, vector: str, small: bool) -> DataFrame:
    """The cells with ``faced``: each passer's sum of ``vector`` over the
    defenses faced, weighted by dropbacks."""
    values = defenses.select("defteam", F.col(vector).alias("_value"))
    met = cells.join(F.broadcast(values) if small else values, "defteam")
    return met.withColumn("faced", F.sum(F.col("n") * F.col("_value")).over(_by_passer()))


def _start(cells: DataFrame, lam: float) -> tuple[DataFrame, dict[str, float]]:
    """The reduced system ``K w = r`` in the intercept and the defenses, with
    ``K = D0 - sum_p b_p b_p' / (n_p + lam)``, where ``b_p`` are passer p's
    dropbacks overall and against each defense: one row per defense with its
    dropbacks, diagonal element and right side, and the intercept's own."""
    shrink = F.col("n_p") + F.lit(lam)
    defenses = materialize(cells.groupBy("defteam").agg(
        F.sum("n").cast("double").alias("n_t"),
        (F.sum("n") + lam - F.sum(F.col("n") * F.col("n") / shrink)).alias("diag"),
        (F.sum("s") - F.sum(F.col("n") * F.col("s_p") / shrink)).alias("r"),
        F.sum(F.col("n") * F.col("n_p") / shrink).alias("_q0"),
    ).withColumns({"x": F.lit(0.0), "p": F.col("r") / F.col("diag")}))
    sums = defenses.agg(
        F.count(F.lit(1)).alias("defenses"), F.sum("n_t").alias("total"), (F.sum("n_t") - F.sum("_q0")).alias("diag"),
        F.sum("r").alias("r"), F.sum(F.col("r") * F.col("p")).alias("rz"), F.sum(F.col("r") * F.col("r")).alias("rr"),
    ).first().asDict()
    return defenses.drop("_q0"), sums


def _solve(cells: DataFrame, lam: float, tol: float = TOLERANCE, most: int = MOST_STEPS) -> tuple[float, DataFrame, bool]:
    """The intercept and the table of defense effects ``x``, by conjugate
    gradients with a diagonal preconditioner; and whether that table is small
    enough to broadcast."""
    defenses, start = _start(cells, lam)
    small = start["defenses"] <= BROADCAST_DEFENSES
    total, diag = start["total"], start["diag"]
    # The intercept's right side is the sum of the defenses', as every dropback has one.
    x0, r0 = 0.0, start["r"]
    p0 = r0 / diag
    rz, limit = start["rz"] + r0 * p0, tol * tol * (start["rr"] + r0 * r0)
    left = start["rr"] + r0 * r0
    for _ in range(most):
        if left <= limit:
            return x0, defenses, small
        share = (F.col("n_p") * F.lit(p0) + F.col("faced")) / (F.col("n_p") + F.lit(lam))
        back = _faced(cells, defenses, "p", small).groupBy("defteam").agg(F.sum(F.col("n") * share).alias("_back"))
        kp = F.col("n_t") * F.lit(p0) + (F.col("n_t") + F.lit(lam)) * F.col("p") - F.col("_back")
        step = materialize(back.join(F.broadcast(defenses) if small else defenses, "defteam").withColumn("kp", kp))
        sums = step.agg(*[F.sum(c).alias(name) for name, c in {
            "np": F.col("n_t") * F.col("p"), "back": F.col("_back"), "pk": F.col("p") * F.col("kp"),
        }.items()]).first()
        kp0 = total * p0 + sums["np"] - sums["back"]
        alpha = rz / (p0 * kp0 + sums["pk"])
        x0, r0 = x0 + alpha * p0, r0 - alpha * kp0
        moved = step.withColumns({"x": F.col("x") + alpha * F.col("p"), "r": F.col("r") - alpha * F.col("kp")})
        # These sums are taken from the new remainder itself. Derived from the old
        # ones by subtraction, they would be mere rounding errors after a step that
        # nearly solves the system, and spoil the next direction.
        sums = moved.agg(F.sum(F.col("r") * F.col("r")).alias("rr"), F.sum(F.col("r") * F.col("r") / F.col("diag")).alias("rz")).first()
        left, new = sums["rr"] + r0 * r0, sums["rz"] + r0 * r0 / diag
        p0 = r0 / diag + new / rz * p0
        defenses = moved.select("defteam", "n_t", "diag", "x", "r", (F.col("r") / F.col("diag") + new / rz * F.col("p")).alias("p"))
        rz = new
    raise RuntimeError(f"the ridge fit did not converge in {most} steps")


def opponent_adjusted_epa(dropbacks: DataFrame, lam: float = RIDGE_PENALTY) -> DataFrame:
    """Per passer name: dropbacks, raw mean EPA, the fitted passer effect
    and the adjusted EPA per play (intercept plus passer effect).

    ``dropbacks`` must carry ``defteam``. The cells, with each passer's
    totals, are hash-partitioned by passer and checkpointed, so the solver's
    repeated passes read a small materialized table instead of replaying
    the plays, and keep that partitioning.
    """
    cells = (
        effect_cells(dropbacks)
        .repartition("QB")
        .withColumn("n_p", F.sum("n").over(_by_passer()))
        .withColumn("s_p", F.sum("s").over(_by_passer()))
    )
    cells = materialize(cells)
    spark = cells.sparkSession
    if cells.isEmpty():
        return spark.createDataFrame([], RESULT_SCHEMA)
    m, defenses, small = _solve(cells, float(lam))
    per_passer = _faced(cells, defenses, "x", small).groupBy("QB", "n_p", "s_p").agg(F.max("faced").alias("faced"))
    effect = (F.col("s_p") - F.col("n_p") * F.lit(m) - F.col("faced")) / (F.col("n_p") + F.lit(float(lam)))
    return per_passer.select(
        "QB",
        F.col("n_p").cast("long").alias("dropbacks"),
        (F.col("s_p") / F.col("n_p")).alias("raw_epa_per_play"),
        effect.alias("passer_effect"),
        (F.lit(m) + effect).alias("adjusted_epa_per_play"),
    )
