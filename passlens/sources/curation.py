"""Current version of every play.

The feed delivers some plays twice (identical copies) and some again later
with a corrected EPA. The current version of a play is its latest delivery.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlens import schemas
from passlens.schemas import PLAY_KEY
from passlens.sources import storage
from passlens.sources.ingest import read_season_table, write_season_partitions


def current_plays(deliveries: DataFrame) -> DataFrame:
    """Keep one row per (game_id, play_id): the one with the greatest
    ``ingested_at``, all columns unchanged.

    Deliveries that tie on ``ingested_at`` are identical, so which of them
    is kept does not matter. The plan is one hash exchange on the play key.
    Spark adds a map-side group limit before it, which keeps one row per
    play in every map task: even a play delivered millions of times reaches
    the shuffle as at most one row per task, so no window partition can
    grow with the number of copies.
    """
    w = Window.partitionBy(*PLAY_KEY).orderBy(F.col("ingested_at").desc())
    return (
        deliveries.withColumn("_delivery_rank", F.row_number().over(w))
        .where(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )


def current_plays_in_seasons(deliveries: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    """The current plays whose current version belongs to ``seasons``; the
    same rows as filtering ``current_plays(deliveries)`` by season, but
    without reading every season in full.

    Deliveries of the chosen seasons are read with the season filter pushed
    to the scan and reduced to their latest version. A play's latest
    delivery could still lie in another season, so the other seasons are
    read with the play key and arrival time only (three narrow columns),
    cut to the games that the chosen seasons name too (normally none),
    reduced to each play's latest arrival there, and every candidate with a
    later delivery elsewhere is dropped by an anti join. Both sides are
    hash-partitioned on the play key, so the anti join adds no shuffle of
    the wide rows.
    """
    if seasons is None:
        return current_plays(deliveries)
    chosen = sorted({int(s) for s in seasons})
    if not chosen:
        raise ValueError("at least one season must be selected")
    in_chosen = F.col("season").isin(chosen)
    candidates = current_plays(deliveries.where(in_chosen))
    games = deliveries.where(in_chosen).select("game_id").distinct()
    elsewhere = (
        deliveries.where(~in_chosen | F.col("season").isNull())
        .join(games, "game_id", "left_semi")
        .groupBy(*PLAY_KEY)
        .agg(F.max("ingested_at").alias("_latest_elsewhere"))
    )
    c, e = candidates.alias("c"), elsewhere.alias("e")
    superseded = [F.col(f"c.{k}") == F.col(f"e.{k}") for k in PLAY_KEY]
    superseded.append(F.col("e._latest_elsewhere") > F.col("c.ingested_at"))
    return c.join(e, on=superseded, how="left_anti")


# The curated table is partitioned by season and week, which the game id
# fixes for every delivery of a play, so a merge rewrites only the weeks
# that its rows belong to.
CURATED_PARTITIONS = ("season", "week")


def merge_into_current(
    spark: SparkSession, updates: DataFrame, table_path: str, staging_path: str, reuse_staging: bool = False
) -> DataFrame:
    """Upsert deliveries into the curated current-plays table at
    ``table_path`` and return the (season, week) partitions rewritten.

    An incoming row replaces the stored row of its play only when it was
    ingested later, and is inserted when the play is new; so merging the
    same rows again, older rows, or the rows in any order or split leaves
    the same table. Only the weeks that incoming rows name, or that hold
    their plays now, are read in full and rewritten.

    The merged weeks are first written to ``staging_path`` and then swapped
    into the table with a dynamic partition overwrite. With
    ``reuse_staging`` a completed staging copy from an earlier, interrupted
    attempt is used as it is. Without it such a swap is finished first and
    the updates are then merged. Either way a retry after a failure part-way
    through the swap cannot lose stored rows.
    """
    parts = list(CURATED_PARTITIONS)
    swapped = f"{staging_path}/_SWAPPED"
    if not reuse_staging and storage.is_complete(spark, staging_path) and not storage.exists(spark, swapped):
        write_season_partitions(read_season_table(spark, staging_path), table_path, CURATED_PARTITIONS)
    scope: list[tuple] = []
    if storage.exists(spark, table_path):
        # A correction may give a play another week, so the partitions that
        # hold the incoming plays now are rewritten too.
        held = read_season_table(spark, table_path).join(updates.select(*PLAY_KEY), on=list(PLAY_KEY), how="left_semi")
        # At most one row per season and week.
        scope = [tuple(r) for r in updates.select(*parts).union(held.select(*parts)).distinct().collect()]
    if not (reuse_staging and storage.is_complete(spark, staging_path)):
        incoming = current_plays(updates.select(*schemas.PLAYS.fieldNames()))
        if not storage.exists(spark, table_path):
            # A new table holds no stored rows that a failed swap could lose,
            # so the incoming rows are written in place.
            write_season_partitions(incoming, table_path, CURATED_PARTITIONS)
            return read_season_table(spark, table_path).select(*parts).distinct()
        stored = read_season_table(spark, table_path)
        touched = F.broadcast(spark.createDataFrame(scope, stored.select(*parts).schema))
        affected = stored.join(touched, on=parts, how="left_semi")
        merged = current_plays(affected.unionByName(incoming))
        write_season_partitions(merged, staging_path, CURATED_PARTITIONS, replace_all=True)
    staged = read_season_table(spark, staging_path)
    write_season_partitions(staged, table_path, CURATED_PARTITIONS, scope=scope)
    storage.mark(spark, swapped)
    return spark.createDataFrame(scope, staged.select(*parts).schema)
