"""The report table: every summary row in report columns and report order,
plain for export or formatted for display."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passlens.functions.expressions import format_metric
from passlens.operators.ordering import with_position
from passlens.schemas import REPORT_COLUMNS

# Display style of every formatted measure.
DISPLAY_STYLES = {
    "epa_per_play": "signed2",
    "epa_total": "signed1",
    "success_rate": "percent1",
    "cpoe": "signed2",
    "completion_pct": "percent1",
    "air_yards": "fixed1",
    "epa_clean": "signed3",
    "epa_pressure": "signed3",
    "pressure_drop": "fixed3",
    "pressure_rate": "percent1",
    "time_to_throw": "seconds2",
}

COUNT_COLUMNS = ["attempts", "touchdowns", "interceptions", "sacks"]


def report_columns(summary: DataFrame) -> DataFrame:
    """The 20 report columns: the summary without the player id, the team
    colour and the two records."""
    return summary.select(*REPORT_COLUMNS)


def report_table(summary: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Report rows of the chosen seasons (all when None) with
    ``report_order``: season descending, EPA per play descending, then QB
    and Team."""
    rows = summary if seasons is None else summary.where(F.col("season").isin(sorted({int(s) for s in seasons})))
    order = [F.col("season").desc(), F.col("epa_per_play").desc_nulls_last(), F.col("QB").asc(), F.col("Team").asc()]
    ordered = with_position(report_columns(rows), order, "report_order")
    return ordered.select("report_order", *REPORT_COLUMNS)


def formatted_report(report: DataFrame) -> DataFrame:
    """The report with every measure as display text: signs, percents and
    fixed decimals, and a dash for a missing value."""
    measures = [format_metric(c, style).alias(c) for c, style in DISPLAY_STYLES.items()]
    return report.select("report_order", "season", "QB", "Team", *COUNT_COLUMNS, *measures)
