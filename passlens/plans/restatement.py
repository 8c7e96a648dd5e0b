"""Published passer figures of each game and how later deliveries restate them.

Figures are published from what arrived within a day of a game's first
delivery. Late plays and corrections change them afterwards. A table keeps
both versions of every game. Each run finds the games with deliveries that
the table has not seen and rewrites only the weeks they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passlens.operators.dropbacks import filter_dropbacks
from passlens.schemas import PLAY_KEY
from passlens.sources.checkpoints import materialize
from passlens.sources.ingest import read_season_table, write_season_partitions

WEEK = ("season", "week")
FIGURES = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("QB", T.StringType()),
        T.StructField("posteam", T.StringType()),
        T.StructField("revised_plays", T.LongType()),
        T.StructField("published_dropbacks", T.LongType()),
        T.StructField("final_dropbacks", T.LongType()),
        T.StructField("published_epa", T.DoubleType()),
        T.StructField("final_epa", T.DoubleType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
    ]
)
SEEN = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("latest", T.TimestampType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
    ]
)


def play_versions(deliveries: DataFrame, hours: int = 24) -> DataFrame:
    """The published and the final version of every play, as one row each or
    as one row that is both, with the flags ``published`` and ``final``.

    The published version is the play's latest delivery among those at most
    ``hours`` after the first delivery of its game. ``revised`` marks plays
    whose latest delivery came after that. Both versions are picked in one
    shuffle by play."""
    first = deliveries.groupBy("game_id").agg((F.min("ingested_at") + F.expr(f"INTERVAL {int(hours)} HOURS")).alias("_until"))
    known = deliveries.join(first, "game_id").withColumn("_in_time", F.col("ingested_at") <= F.col("_until"))
    newest = F.col("ingested_at").desc()
    every, timely = Window.partitionBy(*PLAY_KEY), Window.partitionBy(*PLAY_KEY, "_in_time")
    ranked = known.withColumns({
        "final": F.row_number().over(every.orderBy(newest)) == 1,
        "published": F.col("_in_time") & (F.row_number().over(timely.orderBy(newest)) == 1),
        "revised": F.max("ingested_at").over(every) > F.col("_until"),
    })
    return ranked.where("final or published").drop("_until", "_in_time")


def game_figures(deliveries: DataFrame, hours: int = 24) -> DataFrame:
    """Dropbacks and their EPA per game, passer and team in both versions,
    and how many of the plays behind them were revised."""
    rows = filter_dropbacks(play_versions(deliveries, hours))
    count = lambda flag: F.count_if(F.col(flag))
    epa = lambda flag: F.sum(F.when(F.col(flag), F.col("epa")))
    keys = [*WEEK, "game_id", F.col("passer_player_name").alias("QB"), "posteam"]
    figures = rows.groupBy(*keys).agg(
        F.count_distinct(F.when(F.col("revised"), F.col("play_id"))).alias("revised_plays"),
        count("published").alias("published_dropbacks"), count("final").alias("final_dropbacks"),
        epa("published").alias("published_epa"), epa("final").alias("final_epa"),
    )
    return figures.select(*FIGURES.fieldNames())


def publish_games(spark: SparkSession, deliveries: DataFrame, table_path: str, hours: int = 24) -> DataFrame:
    """Bring the table of game figures at ``table_path`` up to date with all
    ``deliveries`` so far and return the table.

    The games seen are noted after their figures are written, so a run that
    was stopped is simply repeated by the next one. Without new deliveries
    nothing is written. Exact repeats of a delivery are not new."""
    figures, seen = f"{table_path}/figures", f"{table_path}/seen"
    arrivals = deliveries.groupBy(*WEEK, "game_id", "play_id", "ingested_at").agg(F.lit(1).alias("_one"))
    now = arrivals.groupBy(*WEEK, "game_id").agg(F.count(F.lit(1)).alias("deliveries"), F.max("ingested_at").alias("latest"))
    now = materialize(now.select(*SEEN.fieldNames()))
    changed = now.join(read_season_table(spark, seen, SEEN), SEEN.fieldNames(), "left_anti")
    weeks = materialize(changed.select(*WEEK).distinct())
    if not weeks.isEmpty():
        write_season_partitions(game_figures(deliveries.join(weeks, list(WEEK), "left_semi"), hours), figures, WEEK)
        write_season_partitions(now.join(weeks, list(WEEK), "left_semi"), seen, WEEK)
    return read_season_table(spark, figures, FIGURES)


def restated_games(figures: DataFrame) -> DataFrame:
    """The rows of the table of game figures that hold a revised play."""
    return figures.where(F.col("revised_plays") > 0).drop(*WEEK)
