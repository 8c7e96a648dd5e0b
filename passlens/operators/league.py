"""League-level views over the passer summary: snapshot, leaders, centre
lines, rankings and the accuracy-versus-efficiency view.

All of them read the summary, which has one row per qualifying passer,
team and season. Scalars such as a league average are computed by a global
aggregate, which Spark combines per partition before a single tiny merge,
and are attached to the rows by a broadcast of that one-row result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passlens.functions.expressions import passer_label, side_of
from passlens.operators.ordering import with_position

LEADER_METRICS = ("epa_per_play", "cpoe", "touchdowns", "success_rate")
CENTRE_METRICS = ("epa_per_play", "success_rate")
RECORD_COLUMNS = {"regular": "reg_record", "postseason": "post_record"}
SIZE_METRICS = ("attempts", "touchdowns", "air_yards", "pressure_rate", "time_to_throw")
NOT_AVAILABLE = "N/A"


def mean_of_rounded(col: str, digits: int = 2) -> Column:
    """Mean of a column already rounded to ``digits`` decimals.

    The values are summed as whole numbers of hundredths, which a double
    holds exactly, so the mean does not depend on the order in which Spark
    adds the partitions."""
    scale = float(10**digits)
    return F.avg(F.rint(F.col(col) * F.lit(scale))) / F.lit(scale)


def latest_season(summary: DataFrame) -> DataFrame:
    """The one-row table of the newest season present."""
    return summary.agg(F.max("season").alias("season"))


def select_seasons(summary: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Summary rows of the chosen seasons; by default the latest season
    present. An empty list of seasons raises."""
    if seasons is None:
        # A one-row table, so broadcasting it is always safe.
        return summary.join(F.broadcast(latest_season(summary)), on="season", how="left_semi")
    chosen = sorted({int(s) for s in seasons})
    if not chosen:
        raise ValueError("at least one season must be selected")
    return summary.where(F.col("season").isin(chosen))


def league_snapshot(summary: DataFrame) -> DataFrame:
    """Qualifying rows (rows, not people) and their mean EPA per play."""
    return summary.agg(
        F.count(F.lit(1)).alias("qualifying_rows"),
        mean_of_rounded("epa_per_play").alias("avg_epa_per_play"),
    )


def _leader(metric: str, extra_order: Sequence[str]) -> Column:
    value = F.col(metric).cast("double")
    # The smallest struct has the largest value, then the lowest keys.
    best = F.struct((-value).alias("_neg"), *[F.col(c) for c in extra_order], value.alias("value"))
    return F.min(F.when(value.isNotNull(), best)).alias(f"_best_{metric}")


def _unpivot_leaders(agg: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    def entry(m: str) -> Column:
        fields = [F.lit(m).alias("metric")]
        if "season" not in keys:
            fields.append(F.col(f"_best_{m}.season").alias("season"))
        fields += [
            F.coalesce(F.col(f"_best_{m}.QB"), F.lit(NOT_AVAILABLE)).alias("QB"),
            F.col(f"_best_{m}.Team").alias("Team"),
            F.col(f"_best_{m}.value").alias("value"),
        ]
        return F.struct(*fields)

    return agg.select(*keys, F.inline(F.array(*[entry(m) for m in metrics])))


def league_leaders(summary: DataFrame, metrics: Sequence[str] = LEADER_METRICS) -> DataFrame:
    """The leading row for each metric: the largest non-NULL value, ties to
    the lowest (season, QB, Team). A metric that is NULL everywhere gives
    ``N/A``; an empty summary gives no rows."""
    agg = summary.agg(F.count(F.lit(1)).alias("_rows"), *[_leader(m, ["season", "QB", "Team"]) for m in metrics])
    return (
        _unpivot_leaders(agg.where(F.col("_rows") > 0), [], metrics)
        .select("metric", "season", "QB", "Team", "value")
    )


def leaders_by_season(summary: DataFrame, metrics: Sequence[str] = LEADER_METRICS) -> DataFrame:
    """League leaders within every season present; ties go to the lowest
    (QB, Team)."""
    agg = summary.groupBy("season").agg(*[_leader(m, ["QB", "Team"]) for m in metrics])
    return _unpivot_leaders(agg, ["season"], metrics).select("season", "metric", "QB", "Team", "value")


def league_average(summary: DataFrame, metrics: Sequence[str] = CENTRE_METRICS) -> DataFrame:
    """The unweighted mean of each metric over all rows, one row per metric;
    NULL when there are no values."""
    agg = summary.agg(*[mean_of_rounded(m).alias(m) for m in metrics])
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).alias("average")) for m in metrics]
    return agg.select(F.inline(F.array(*entries)))


def league_average_by_season(summary: DataFrame) -> DataFrame:
    """Per season: qualifying rows and the unweighted means of EPA per play
    and success rate."""
    return summary.groupBy("season").agg(
        F.count(F.lit(1)).alias("qualifying_rows"),
        mean_of_rounded("epa_per_play").alias("avg_epa_per_play"),
        mean_of_rounded("success_rate").alias("avg_success_rate"),
    )


def versus_league(rows: DataFrame, metric: str) -> DataFrame:
    """Attach the league average of ``metric`` over ``rows``, the row's
    difference from it and whether it is above, at or below."""
    centre = rows.agg(mean_of_rounded(metric).alias("league_average"))
    # The centre is a single row, so attaching it is a broadcast of one row.
    out = rows.crossJoin(F.broadcast(centre))
    diff = F.col(metric) - F.col("league_average")
    return out.withColumn("vs_league", diff).withColumn("side", side_of(diff))


def ranking(
    summary: DataFrame,
    metric: str,
    seasons: Iterable[int] | None = None,
    record_type: str = "regular",
) -> DataFrame:
    """Rank the selected summary rows by ``metric``, best first, ties by
    season, QB and Team; with the league average, the difference from it,
    a label and the chosen record."""
    chosen = None if seasons is None else sorted({int(s) for s in seasons})
    selected = select_seasons(summary, chosen)
    multi = chosen is not None and len(chosen) > 1
    rows = versus_league(selected, metric).withColumn("record", F.col(RECORD_COLUMNS[record_type]))
    rows = rows.withColumn("label", passer_label("QB", "Team", "record", "season" if multi else None))
    ranked = with_position(
        rows, [F.col(metric).desc_nulls_last(), F.col("season").asc(), F.col("QB").asc(), F.col("Team").asc()], "rank"
    )
    return ranked.select(
        "rank",
        "season",
        "QB",
        "Team",
        "label",
        F.col(metric).alias("metric_value"),
        "league_average",
        "vs_league",
        "side",
        "epa_per_play",
        "success_rate",
        "attempts",
        "touchdowns",
        "interceptions",
        "record",
    )


def epa_ranking(summary: DataFrame, seasons: Iterable[int] | None = None, record_type: str = "regular") -> DataFrame:
    return ranking(summary, "epa_per_play", seasons, record_type)


def success_ranking(summary: DataFrame, seasons: Iterable[int] | None = None, record_type: str = "regular") -> DataFrame:
    return ranking(summary, "success_rate", seasons, record_type)


def accuracy_points(
    summary: DataFrame,
    seasons: Iterable[int] | None = None,
    size_metric: str = "attempts",
    record_type: str = "regular",
) -> DataFrame:
    """Rows of the selected seasons that have a CPOE, with EPA, a size
    measure, the chosen record and the pressure figures."""
    if size_metric not in SIZE_METRICS:
        raise ValueError(f"size_metric must be one of {SIZE_METRICS}")
    rows = select_seasons(summary, seasons).where(F.col("cpoe").isNotNull())
    return rows.select(
        "season",
        "QB",
        "Team",
        "cpoe",
        "epa_per_play",
        "success_rate",
        F.col(size_metric).cast("double").alias("size_value"),
        F.col(RECORD_COLUMNS[record_type]).alias("record"),
        "epa_clean",
        "epa_pressure",
        "pressure_drop",
        "pressure_rate",
        "time_to_throw",
    )


def accuracy_summary(points: DataFrame) -> DataFrame:
    """Centre lines, extremes, ranges and quadrant midpoints of the
    accuracy points: one row, all NULL when there are none."""
    agg = points.agg(
        mean_of_rounded("epa_per_play").alias("epa_mean"),
        mean_of_rounded("cpoe").alias("cpoe_mean"),
        mean_of_rounded("success_rate").alias("success_mean"),
        F.min("epa_per_play").alias("epa_min"),
        F.max("epa_per_play").alias("epa_max"),
        F.min("cpoe").alias("cpoe_min"),
        F.max("cpoe").alias("cpoe_max"),
    )
    return agg.select(
        "epa_mean",
        "cpoe_mean",
        "success_mean",
        "epa_min",
        "epa_max",
        (F.col("epa_max") - F.col("epa_min")).alias("epa_range"),
        "cpoe_min",
        "cpoe_max",
        (F.col("cpoe_max") - F.col("cpoe_min")).alias("cpoe_range"),
        ((F.col("cpoe_mean") + F.col("cpoe_max")) / 2).alias("cpoe_right"),
        ((F.col("cpoe_mean") + F.col("cpoe_min")) / 2).alias("cpoe_left"),
        ((F.col("epa_mean") + F.col("epa_max")) / 2).alias("epa_top"),
        ((F.col("epa_mean") + F.col("epa_min")) / 2).alias("epa_bottom"),
    )


def accuracy_quadrants(points: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Classify each point against the mean CPOE and the mean EPA; a value
    equal to the mean counts as high."""
    centre = (summary if summary is not None else accuracy_summary(points)).select("cpoe_mean", "epa_mean")
    # One row of means, broadcast to every point.
    out = points.crossJoin(F.broadcast(centre))
    accurate = F.col("cpoe") >= F.col("cpoe_mean")
    efficient = F.col("epa_per_play") >= F.col("epa_mean")
    quadrant = (
        F.when(accurate & efficient, "accurate_and_efficient")
        .when(accurate, "accurate_only")
        .when(efficient, "efficient_only")
        .otherwise("neither")
    )
    return out.select("season", "QB", "Team", "cpoe", "epa_per_play", quadrant.alias("quadrant"))


def distinct_values(summary: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """The distinct values of one summary column with their 1-based
    position in ascending (or descending) order, for pickers."""
    values = summary.select(column).distinct()
    order = F.col(column).desc() if descending else F.col(column).asc()
    return with_position(values, [order], "position").select(column, "position")


def distinct_seasons(summary: DataFrame) -> DataFrame:
    """Seasons present, newest first, with their 1-based position."""
    return distinct_values(summary, "season", descending=True)


def distinct_passers(summary: DataFrame) -> DataFrame:
    """Passer names present in ascending binary order, with their position."""
    return distinct_values(summary, "QB")


PERCENTILE_METRICS = ("epa_per_play", "cpoe", "success_rate")


def passer_percentiles(summary: DataFrame, metrics: Sequence[str] = PERCENTILE_METRICS) -> DataFrame:
    """Each summary row's percent rank within its season for each metric:
    0 for the lowest value and 1 for the highest, ties sharing the lower
    rank. Rows whose value is NULL get NULL and do not count. A season holds
    one row per qualifying passer and team, so each window is small."""
    out = summary.select("season", "QB", "Team", *metrics)
    for m in metrics:
        present = F.col(m).isNotNull()
        w = Window.partitionBy("season", present).orderBy(F.col(m).asc())
        out = out.withColumn(f"{m}_pct", F.when(present, F.percent_rank().over(w)))
    return out.select("season", "QB", "Team", *metrics, *[f"{m}_pct" for m in metrics])
