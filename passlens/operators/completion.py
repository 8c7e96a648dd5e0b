"""Expected completion: the model behind completion over expected (CPOE).

A logistic regression, fitted with Spark MLlib (a distributed optimiser
that aggregates gradients over the partitions), predicts whether a thrown
pass is completed from its depth and pocket conditions. Every pass is then
scored: its expected completion probability and its completion over
expected in percentage points.

Games are split into a fitting set and a held-out set by a hash of the game
id, so the held-out passes measure how well the model generalises; all
passes of one game fall on the same side.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passlens.sources.checkpoints import materialize

HOLDOUT_BUCKETS = 5  # one game in five is held out
FEATURES = ["air_yards", "air_yards_sq", "deep", "behind_line", "pressured", "ttt_known", "ttt", "postseason"]


def thrown_passes(current: DataFrame) -> DataFrame:
    """Pass attempts that left the passer's hand: no sack, no scramble, a
    recorded air distance and a known outcome."""
    return current.where(
        (F.col("pass_attempt") == 1)
        & F.coalesce(F.col("sack") == 0, F.lit(True))
        & F.coalesce(F.col("qb_scramble") == 0, F.lit(True))
        & F.col("air_yards").isNotNull()
        & F.col("complete_pass").isNotNull()
    )


def holdout_flag() -> Column:
    return F.pmod(F.xxhash64("game_id"), F.lit(HOLDOUT_BUCKETS)) == 0


def completion_features(passes: DataFrame) -> DataFrame:
    """Numeric features of each pass; an unknown time to throw is flagged
    and set to zero rather than dropped."""
    air = F.col("air_yards")
    ttt_known = F.col("time_to_throw").isNotNull()
    return passes.select(
        "game_id",
        "play_id",
        "season",
        "week",
        "season_type",
        "posteam",
        F.col("passer_player_name").alias("QB"),
        F.col("complete_pass").cast("double").alias("label"),
        air.alias("air_yards"),
        (air * air).alias("air_yards_sq"),
        F.greatest(air - F.lit(20.0), F.lit(0.0)).alias("deep"),
        F.least(air, F.lit(0.0)).alias("behind_line"),
        F.col("was_pressure").eqNullSafe(F.lit(True)).cast("double").alias("pressured"),
        ttt_known.cast("double").alias("ttt_known"),
        F.when(ttt_known, F.col("time_to_throw")).otherwise(F.lit(0.0)).alias("ttt"),
        (F.col("season_type") == "POST").cast("double").alias("postseason"),
        holdout_flag().alias("held_out"),
    )


def expected_completion(current: DataFrame, max_iter: int = 100, reg_param: float = 1e-4) -> DataFrame:
    """Fit the model on the fitting games' thrown passes and score every
    thrown pass: ``cp`` is the expected completion probability and ``cpoe``
    is ``100 * (complete_pass - cp)``; ``held_out`` marks passes of games
    the model did not see."""
    rows = completion_features(thrown_passes(current))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    model = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param, standardization=True
    ).fit(assembled.where(~F.col("held_out")))
    scored = model.transform(assembled)
    cp = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        "game_id",
        "play_id",
        "season",
        "week",
        "season_type",
        "posteam",
        "QB",
        F.col("label").cast("int").alias("complete_pass"),
        "air_yards",
        cp.alias("cp"),
        (F.lit(100.0) * (F.col("label") - cp)).alias("cpoe"),
        "held_out",
    )


FOLDS = 3  # parts of the games that are scored by a fit on the others
ARRIVAL_FEATURES = ["air_yards", "deep", "separation_known", "separation", "wide_open", "time_known", "time", "pressured"]


def _arrival_features(passes: DataFrame, context: DataFrame, folds: int) -> DataFrame:
    """What is known of each pass as the ball arrives. Unknown values are
    flagged and set to zero, so that every pass can be scored."""
    near = context.where(F.col("separation").isNotNull()).groupBy("game_id", "play_id").agg(F.max("separation").alias("separation"))
    known = lambda c: F.col(c).isNotNull().cast("double")
    value = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return passes.join(near, ["game_id", "play_id"], "left").select(
        "season", F.col("passer_player_name").alias("QB"), F.col("complete_pass").cast("double").alias("label"), "cpoe",
        F.pmod(F.xxhash64("game_id"), F.lit(folds)).cast("int").alias("fold"),
        "air_yards", F.greatest(F.col("air_yards") - 20, F.lit(0.0)).alias("deep"),
        known("separation").alias("separation_known"), value("separation").alias("separation"),
        F.greatest(value("separation") - 3, F.lit(0.0)).alias("wide_open"),
        known("time_to_throw").alias("time_known"), value("time_to_throw").alias("time"),
        F.col("was_pressure").eqNullSafe(F.lit(True)).cast("double").alias("pressured"),
    )


def cross_fitted_completion(current: DataFrame, context: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Every named pass attempt with an air distance and an outcome, with its
    ``expected`` completion probability from a fit that saw no pass of its
    game.

    The features are written once; each fit aggregates its gradients over
    them, and its few coefficients become a plain column expression. Passes
    whose game has no others to learn from get one half."""
    passes = current.where(
        (F.col("pass_attempt") == 1) & F.col("passer_player_name").isNotNull() & F.col("complete_pass").isNotNull() & F.col("air_yards").isNotNull()
    )
    rows = materialize(_arrival_features(passes, context, folds))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    assembled = VectorAssembler(inputCols=ARRIVAL_FEATURES, outputCol="features").transform(rows)
    expected = F.lit(0.5)
    for fold in sizes:
        if sum(sizes.values()) == sizes[fold]:
            continue
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(assembled.where(F.col("fold") != fold))
        score = F.lit(float(model.intercept))
        for name, weight in zip(ARRIVAL_FEATURES, model.coefficients):
            score = score + F.col(name) * float(weight)
        expected = F.when(F.col("fold") == fold, 1 / (1 + F.exp(-score))).otherwise(expected)
    # A fit on passes with one outcome only would be certain of it.
    return rows.withColumn("expected", F.greatest(F.least(expected, F.lit(1 - 1e-6)), F.lit(1e-6)))


def model_cpoe_by_passer(current: DataFrame, context: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Completion over expected per season and passer name, recomputed from
    the fitted model, next to the feed's own mean, with the model's mean log
    loss on the passes."""
    scored = cross_fitted_completion(current, context, folds)
    loss = -F.log(F.when(F.col("label") == 1, F.col("expected")).otherwise(1 - F.col("expected")))
    out = scored.groupBy("season", "QB").agg(
        F.count(F.lit(1)).alias("passes"), F.avg("label").alias("completion_pct"), F.avg("expected").alias("expected_completion"),
        F.avg("cpoe").alias("feed_cpoe"), F.avg(loss).alias("log_loss"),
    )
    over = 100 * (F.col("completion_pct") - F.col("expected_completion"))
    return out.select("season", "QB", "passes", "completion_pct", "expected_completion", over.alias("model_cpoe"), "feed_cpoe", "log_loss")
