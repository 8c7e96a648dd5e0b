"""Rankings of several saved selections from one pass over the plays.

A selection is what the controls of a ranking view hold: seasons, game type,
weeks, attempt threshold, metric and record. The plays of all selected
seasons are reduced once to their small game cells; a table of the
selections is then joined with the cells, so that another selection costs
another copy of some cells and no further read of the plays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passlens.functions.expressions import DASH, passer_label, round_half_even, with_default
from passlens.operators import dropbacks as db
from passlens.operators.efficiency import MEANS, selection_efficiency
from passlens.operators.league import RECORD_COLUMNS, mean_of_rounded
from passlens.operators.ordering import with_position
from passlens.operators.records import completed_games, game_starters, season_records, starter_results
from passlens.plans.summary import named_attempts, passer_game_cells
from passlens.sources.checkpoints import materialize


@dataclass(frozen=True)
class Selection:
    """One saved selection. ``weeks`` apply as in the passer summary, and the
    threshold defaults to that of the game type."""

    name: str
    seasons: tuple[int, ...]
    game_type: str = db.REGULAR
    weeks: tuple[int, int] | None = db.DEFAULT_WEEKS
    min_attempts: int | None = None
    metric: str = "epa_per_play"
    record_type: str = "regular"

    def __post_init__(self) -> None:
        if not self.seasons:
            raise ValueError(f"selection {self.name!r} has no seasons")
        if self.metric not in MEANS:
            raise ValueError(f"metric must be one of {tuple(MEANS)}, got {self.metric!r}")
        if self.record_type not in RECORD_COLUMNS:
            raise ValueError(f"record_type must be one of {tuple(RECORD_COLUMNS)}, got {self.record_type!r}")
        if self.game_type not in db.GAME_TYPES:
            raise ValueError(f"game_type must be one of {db.GAME_TYPES}, got {self.game_type!r}")


def _cells_of(selections: Sequence[Selection], cells: DataFrame) -> DataFrame:
    """The cells of each selection, under its name."""
    chosen = [
        F.when(F.col("season").isin([int(x) for x in s.seasons]) & db.game_filter(s.game_type, s.weeks), F.lit(s.name)) for s in selections
    ]
    return cells.withColumn("selection", F.explode(F.array_compact(F.array(*chosen))))


def saved_selections(current: DataFrame, schedules: DataFrame, selections: Sequence[Selection]) -> DataFrame:
    """The ranked summary rows of every selection.

    ``rank`` starts at 1 in each selection, best value first, missing values
    last, ties by season, name and team; ``league_average`` is the unweighted
    mean of the selection's values. A selection's rows don't depend on the
    others, and one that nobody qualifies for has none."""
    names = [s.name for s in selections]
    if not names or len(set(names)) < len(names):
        raise ValueError("selections must be given, each under its own name")
    seasons = sorted({int(x) for s in selections for x in s.seasons})
    cells = materialize(passer_game_cells(db.filter_seasons(current, seasons)))
    spark = cells.sparkSession
    options = spark.createDataFrame(
        [(s.name, db.resolve_min_attempts(s.game_type, s.min_attempts), s.metric, s.record_type, len(set(s.seasons)) > 1) for s in selections],
        "selection string, least long, metric string, record_type string, several boolean",
    )
    starters = game_starters(named_attempts(cells))
    records = season_records(starter_results(starters, completed_games(db.filter_seasons(schedules, seasons))))
    # One row per selection, so the broadcast is as small as the list given.
    rows = selection_efficiency(_cells_of(selections, cells)).join(F.broadcast(options), "selection").where(F.col("attempts") >= F.col("least"))
    value = F.coalesce(*[F.when(F.col("metric") == m, F.col(m)) for m in MEANS])
    record = F.coalesce(*[F.when(F.col("record_type") == kind, F.col(c)) for kind, c in RECORD_COLUMNS.items()])
    rows = rows.join(records, ["season", "QB"], "left").select(
        "selection", "season", "QB", "Team", "metric", round_half_even(value, 2).alias("value"), "attempts",
        with_default(record, DASH).alias("record"), "several",
    )
    order = ["season", "QB", "Team"]
    placed = with_position(rows, [F.col("selection"), F.col("value").desc_nulls_last(), *map(F.col, order)], "_place", "bigint")
    whole = placed.groupBy("selection").agg(F.min("_place").alias("_first"), mean_of_rounded("value").alias("league_average"))
    label = F.when(F.col("several"), passer_label(season="season")).otherwise(passer_label())
    return placed.join(F.broadcast(whole), "selection").select(
        "selection", (F.col("_place") - F.col("_first") + 1).alias("rank"), *order, label.alias("label"), "metric", "value", "league_average", "attempts", "record"
    )
