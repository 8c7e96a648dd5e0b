"""Checks of the raw play feed: duplicates, corrections, missing ids, late
deliveries and values outside their domains.

The feed is first reduced to its distinct deliveries, one row per
(game_id, play_id, ingested_at) with the number of copies and the per-row
flags summed. Spark combines copies inside every map task before that
shuffle, so even a play delivered millions of times moves as one row per
task. Each game's first arrival is then aggregated from those rows and
joined back (adaptive execution splits the join if one game is hot), and
the per-play and per-game figures roll up from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passlens import schemas
from passlens.operators.dropbacks import is_dropback

LATE_AFTER_MICROS = 24 * 3600 * 1_000_000  # a delivery a day after the game's first is late

QUALITY_RULES = (
    "repeated_delivery",
    "corrected_play",
    "named_without_id",
    "name_untrimmed",
    "dropback_without_epa",
    "dropback_without_team",
    "late_delivery",
)

DELIVERY = ["game_id", "play_id", "ingested_at"]


def _row_hash() -> Column:
    """A 64-bit hash of every column, with the NULL pattern mixed in, so
    rows that differ anywhere fall into different groups."""
    names = schemas.PLAYS.fieldNames()
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in names])
    return F.xxhash64(*[F.col(c) for c in names], nulls)


def _with_lateness(deliveries: DataFrame) -> DataFrame:
    """Flag each distinct delivery arriving more than 24 hours after the
    first delivery of its game."""
    firsts = deliveries.groupBy("game_id").agg(F.min("ingested_at").alias("_first"))
    late = (F.unix_micros("ingested_at") - F.unix_micros("_first")) > F.lit(LATE_AFTER_MICROS)
    return deliveries.join(firsts, on="game_id").withColumn("_late", late.cast("long"))


def plays_quality_report(plays: DataFrame) -> DataFrame:
    """One row per rule: the number of offending feed rows and their share
    of all rows.

    ``repeated_delivery`` counts n-1 for every group of n identical rows;
    ``corrected_play`` counts plays delivered at more than one time; the
    others count rows: a name without an id, a name with surrounding white
    space, a dropback without an EPA or without a team, and a delivery more
    than 24 hours after the first delivery of its game.
    """
    dropback = is_dropback()
    name = F.col("passer_player_name")
    flags = {
        "_named_without_id": (name.isNotNull() & F.col("passer_player_id").isNull()).cast("long"),
        "_name_untrimmed": F.coalesce((name != F.regexp_replace(name, r"^\s+|\s+$", "")).cast("long"), F.lit(0)),
        "_dropback_without_epa": F.coalesce((dropback & F.col("epa").isNull()).cast("long"), F.lit(0)),
        "_dropback_without_team": F.coalesce((dropback & F.col("posteam").isNull()).cast("long"), F.lit(0)),
    }
    # Identical rows: same delivery key and same hash of every column.
    copies = plays.groupBy(*DELIVERY, _row_hash().alias("_h")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(n) for n, c in flags.items()]
    )
    deliveries = copies.groupBy(*DELIVERY).agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.col("_rows") - 1).alias("_repeats"),
        *[F.sum(n).alias(n) for n in flags],
    )
    timed = _with_lateness(deliveries).withColumn("_late_rows", F.col("_late") * F.col("_rows"))
    per_play = timed.groupBy("game_id", "play_id").agg(
        F.count(F.lit(1)).alias("_times"),
        *[F.sum(c).alias(c) for c in ["_rows", "_repeats", "_late_rows", *flags]],
    )
    totals = per_play.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_total"),
        F.coalesce(F.sum("_repeats"), F.lit(0)).alias("repeated_delivery"),
        F.count(F.when(F.col("_times") > 1, True)).alias("corrected_play"),
        *[F.coalesce(F.sum(f"_{r}"), F.lit(0)).alias(r) for r in QUALITY_RULES[2:6]],
        F.coalesce(F.sum("_late_rows"), F.lit(0)).alias("late_delivery"),
    )
    entries = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("rows")) for r in QUALITY_RULES]
    return totals.select("_total", F.inline(F.array(*entries))).select(
        "rule", "rows", F.try_divide(F.col("rows").cast("double"), F.col("_total").cast("double")).alias("share")
    )


def late_play_audit(plays: DataFrame) -> DataFrame:
    """Per game: deliveries, distinct plays, first and last arrival, rows
    arriving more than 24 hours after the first, plays delivered at more
    than one time, and the spread in whole seconds."""
    deliveries = plays.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("_rows"))
    timed = _with_lateness(deliveries)
    per_play = timed.groupBy("game_id", "play_id").agg(
        F.count(F.lit(1)).alias("_times"),
        F.sum("_rows").alias("_rows"),
        F.sum(F.col("_late") * F.col("_rows")).alias("_late"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"),
    )
    per_game = per_play.groupBy("game_id").agg(
        F.sum("_rows").cast("long").alias("deliveries"),
        F.count("play_id").alias("plays"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
        F.sum("_late").cast("long").alias("late_rows"),
        F.count(F.when(F.col("_times") > 1, True)).alias("corrected_plays"),
    )
    spread = F.unix_micros("last_ingested_at") - F.unix_micros("first_ingested_at")
    return per_game.withColumn("max_delay_seconds", F.floor(spread / F.lit(1_000_000)).cast("long"))


SEASON_RANGE = (2016, 2025)
WEEK_RANGE = (1, 22)
SEASON_TYPES = ("REG", "POST")


LOST_VALUES = "lost_values"


def violation_reason(lost: Column | None = None) -> Column:
    """The first failing domain check of a row, in order: season, week,
    season type, then any 0/1 flag; NULL for a valid row.

    ``lost`` maps column names to received values that the declared types
    cannot hold, such as a flag of 0.5; they fail their column's check."""
    gone = lambda *names: F.lit(False) if lost is None else F.arrays_overlap(F.map_keys(lost), F.array(*map(F.lit, names)))
    flag_bad = gone(*schemas.FLAG_COLUMNS)
    for c in schemas.FLAG_COLUMNS:
        flag_bad = flag_bad | F.coalesce(~F.col(c).isin(0, 1), F.lit(False))
    season_bad = gone("season") | F.coalesce(~F.col("season").between(*SEASON_RANGE), F.lit(False))
    week_bad = gone("week") | F.coalesce(~F.col("week").between(*WEEK_RANGE), F.lit(False))
    type_bad = F.coalesce(~F.col("season_type").isin(*SEASON_TYPES), F.lit(True))
    return (
        F.when(season_bad, "season")
        .when(week_bad, "week")
        .when(type_bad, "season_type")
        .when(flag_bad, "flag")
    )


def split_bad_plays(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows unchanged, and invalid rows whole, with the ``reason``.
    Plays read with their ``lost_values`` are also checked for those, and
    invalid rows keep them."""
    lost = F.col(LOST_VALUES) if LOST_VALUES in plays.columns else None
    checked = plays.withColumn("_reason", violation_reason(lost))
    good = checked.where(F.col("_reason").isNull()).drop("_reason", LOST_VALUES)
    bad = checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad
