"""Per-passer efficiency aggregates over dropbacks.

The aggregation runs in two steps. The first groups the dropbacks by the
passer-season-team key *and* the passer id, with numeric sums, counts and
the lowest ``play_seq`` only, so Spark plans a hash aggregate with map-side
partial aggregation: a hot key such as a common display name is combined in
every map task before the shuffle. The second step rolls that small result
up to the key and picks the id, which needs a string-valued aggregate and
would otherwise force a sort of every dropback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passlens.functions.expressions import round_half_even

KEY = ["season", "passer_player_name", "posteam"]

# Means of the summary: output name -> input column, averaged skipping NULLs.
MEANS = {
    "epa_per_play": "epa",
    "cpoe": "cpoe",
    "completion_pct": "complete_pass",
    "success_rate": "success",
    "air_yards": "air_yards",
    "pressure_rate": "pressured",
    "time_to_throw": "time_to_throw",
}

# Flag sums of the summary: output name -> 0/1 input column.
SUMS = {
    "attempts": "pass_attempt",
    "interceptions": "interception",
    "touchdowns": "touchdown",
    "sacks": "sack",
}

STATS_COLUMNS = [
    "season",
    "QB",
    "Team",
    "attempts",
    "player_id",
    "epa_total",
    "epa_per_play",
    "cpoe",
    "completion_pct",
    "success_rate",
    "interceptions",
    "touchdowns",
    "sacks",
    "air_yards",
    "pressure_rate",
    "time_to_throw",
]

SPLIT_COLUMNS = ["epa_clean", "epa_pressure", "pressure_drop"]


def _numeric(c: str) -> Column:
    return F.col(c).cast("double")


def _partial_aggregates(dropbacks: DataFrame, keys: list[str], with_split: bool) -> DataFrame:
    aggs = [F.sum(F.col(src).cast("long")).alias(f"_sum_{name}") for name, src in SUMS.items()]
    aggs.append(F.sum("epa").alias("_sum_epa_total"))
    for name, src in MEANS.items():
        aggs.append(F.sum(_numeric(src)).alias(f"_s_{name}"))
        aggs.append(F.count(src).alias(f"_n_{name}"))
    if with_split:
        clean = ~F.col("pressured")
        aggs += [
            F.sum(F.when(clean, F.col("epa"))).alias("_s_clean"),
            F.count(F.when(clean, F.col("epa"))).alias("_n_clean"),
            F.sum(F.when(F.col("pressured"), F.col("epa"))).alias("_s_pressure"),
            F.count(F.when(F.col("pressured"), F.col("epa"))).alias("_n_pressure"),
        ]
    aggs.append(F.min("play_seq").alias("_first_seq"))
    return dropbacks.groupBy(*keys, "passer_player_id").agg(*aggs)


def selected_partials(selected: Column) -> list[Column]:
    """The partial sums and counts of the summary measures over the rows
    where ``selected`` holds, for a first-level aggregation whose key
    includes the passer id. ``_rows`` counts the selected rows."""
    def pick(c: Column) -> Column:
        return F.when(selected, c)

    aggs = [F.sum(pick(F.col(src).cast("long"))).alias(f"_sum_{name}") for name, src in SUMS.items()]
    aggs.append(F.sum(pick(F.col("epa"))).alias("_sum_epa_total"))
    for name, src in MEANS.items():
        aggs.append(F.sum(pick(_numeric(src))).alias(f"_s_{name}"))
        aggs.append(F.count(pick(F.col(src))).alias(f"_n_{name}"))
    clean = selected & ~F.col("pressured")
    pressured = selected & F.col("pressured")
    aggs += [
        F.sum(F.when(clean, F.col("epa"))).alias("_s_clean"),
        F.count(F.when(clean, F.col("epa"))).alias("_n_clean"),
        F.sum(F.when(pressured, F.col("epa"))).alias("_s_pressure"),
        F.count(F.when(pressured, F.col("epa"))).alias("_n_pressure"),
        F.min(pick(F.col("play_seq"))).alias("_first_seq"),
        F.count(pick(F.lit(1))).alias("_rows"),
    ]
    return aggs


def efficiency_from_partials(partials: DataFrame, min_attempts: int) -> DataFrame:
    """The first 19 summary columns from first-level partials (see
    ``selected_partials``) keyed by at least season, name, team and id;
    keys without a selected row are left out."""
    rows = partials.where(F.col("_rows") > 0)
    grouped = _final_aggregates(rows, KEY, with_split=True).withColumnsRenamed(
        {"passer_player_name": "QB", "posteam": "Team"}
    )
    return _round_summary(qualify(grouped, min_attempts))


def selection_efficiency(partials: DataFrame) -> DataFrame:
    """The unrounded measures per ``selection``, season, name and team, from
    partials that carry the name of a selection."""
    grouped = _final_aggregates(partials.where(F.col("_rows") > 0), ["selection", *KEY], with_split=False)
    return grouped.withColumnsRenamed({"passer_player_name": "QB", "posteam": "Team"})


def _mean(s: str, n: str) -> Column:
    return F.try_divide(F.sum(s), F.sum(n).cast("double"))


def _final_aggregates(partials: DataFrame, keys: list[str], with_split: bool) -> DataFrame:
    aggs = [F.coalesce(F.sum(f"_sum_{name}"), F.lit(0)).cast("long").alias(name) for name in SUMS]
    # The id of the earliest play that has one; rows without an id have no
    # ordering value and so can never be chosen.
    first_with_id = F.when(
        F.col("passer_player_id").isNotNull(), F.struct(F.col("_first_seq"), F.col("passer_player_id"))
    )
    aggs.append(F.min_by("passer_player_id", first_with_id).alias("player_id"))
    aggs.append(F.sum("_sum_epa_total").alias("epa_total"))
    aggs += [_mean(f"_s_{name}", f"_n_{name}").alias(name) for name in MEANS]
    if with_split:
        aggs += [
            _mean("_s_clean", "_n_clean").alias("_epa_clean"),
            _mean("_s_pressure", "_n_pressure").alias("_epa_pressure"),
        ]
    return partials.groupBy(*keys).agg(*aggs)


def _grouped(dropbacks: DataFrame, with_split: bool) -> DataFrame:
    keyed = dropbacks.where(F.col("posteam").isNotNull() & F.col("passer_player_name").isNotNull())
    out = _final_aggregates(_partial_aggregates(keyed, KEY, with_split), KEY, with_split)
    return out.withColumnsRenamed({"passer_player_name": "QB", "posteam": "Team"})


def passer_stats(dropbacks: DataFrame) -> DataFrame:
    """The 13 unrounded measures per (season, QB, Team), without threshold.

    Plays without a team are left out. Flag sums treat NULL as 0; means skip
    NULLs and are NULL over only NULLs; ``player_id`` is the id of the
    lowest ``play_seq`` among rows that have one."""
    return _grouped(dropbacks, with_split=False).select(*STATS_COLUMNS)


def _split_columns(clean: Column, pressure: Column) -> list[Column]:
    return [
        round_half_even(clean, 3).alias("epa_clean"),
        round_half_even(pressure, 3).alias("epa_pressure"),
        round_half_even(clean - pressure, 3).alias("pressure_drop"),
    ]


def pressure_split(dropbacks: DataFrame) -> DataFrame:
    """Mean EPA from a clean pocket and under pressure per (season, QB,
    Team), and their difference taken before rounding; all at 3 decimals.
    A side without plays is NULL.

    Both means come from one aggregation with conditional sums, which gives
    the alignment of the two sides without a join."""
    keyed = dropbacks.where(F.col("posteam").isNotNull() & F.col("passer_player_name").isNotNull())
    clean = ~F.col("pressured")
    out = keyed.groupBy(*KEY).agg(
        F.avg(F.when(clean, F.col("epa"))).alias("_clean"),
        F.avg(F.when(F.col("pressured"), F.col("epa"))).alias("_pressure"),
    )
    return out.select(
        F.col("season"),
        F.col("passer_player_name").alias("QB"),
        F.col("posteam").alias("Team"),
        *_split_columns(F.col("_clean"), F.col("_pressure")),
    )


def qualify(stats: DataFrame, min_attempts: int) -> DataFrame:
    """Keep the (season, QB, Team) rows with at least ``min_attempts``
    attempts; applied to aggregated rows, like SQL ``HAVING``."""
    return stats.where(F.col("attempts") >= F.lit(int(min_attempts)))


def with_pressure_split(stats: DataFrame, split: DataFrame) -> DataFrame:
    """Left-join the three pressure-split columns to per-passer stats."""
    return stats.join(split.select("season", "QB", "Team", *SPLIT_COLUMNS), on=["season", "QB", "Team"], how="left")


def qualified_efficiency(dropbacks: DataFrame, min_attempts: int) -> DataFrame:
    """Rounded measures and the pressure split of every (season, QB, Team)
    with at least ``min_attempts`` attempts: the first 19 summary columns.

    One aggregation computes everything; the threshold applies to the
    aggregated rows (SQL ``HAVING``) before any lookup joins them.
    """
    return _round_summary(qualify(_grouped(dropbacks, with_split=True), min_attempts))


def _round_summary(grouped: DataFrame) -> DataFrame:
    rounded = {"epa_total", *MEANS}
    cols = [round_half_even(F.col(c), 2).alias(c) if c in rounded else F.col(c) for c in STATS_COLUMNS]
    return grouped.select(*cols, *_split_columns(F.col("_epa_clean"), F.col("_epa_pressure")))
