"""The passer summary: the 24-column efficiency table of a selection.

The plays of the chosen seasons are read and reduced once, to one cell per
(season, week, season type, team, name, id) holding the named attempts and
the partial sums of every summary measure (``passer_game_cells``). Both the
efficiency roll-up, with the attempt threshold applied right after it, and
the game starters behind the records are computed from those cells. Only
then are the small lookups joined: headshots, team logo and colour, and
the records. No join ever sees play-sized input; Spark's adaptive
execution broadcasts a lookup when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passlens import schemas
from passlens.functions.expressions import DASH, with_default
from passlens.operators import dropbacks as db
from passlens.operators.efficiency import efficiency_from_partials, selected_partials
from passlens.operators.lookups import season_headshots, team_lookup
from passlens.operators.records import GAME_KEY, completed_games, game_starters, season_records, starter_results
from passlens.sources.checkpoints import materialize

ALL_SEASONS = tuple(range(2016, 2026))
DEFAULT_SEASONS = (2025,)


def _check_seasons(seasons: Iterable[int]) -> list[int]:
    chosen = sorted({int(s) for s in seasons})
    if not chosen:
        raise ValueError("at least one season must be selected")
    return chosen


def with_headshots(stats: DataFrame, headshots: DataFrame) -> DataFrame:
    """Left-join the season's headshot by player id; a NULL id matches none."""
    return stats.join(headshots, on=["player_id", "season"], how="left")


def with_teams(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Left-join the team's logo and colour."""
    return stats.join(teams.withColumnRenamed("team_abbr", "Team"), on="Team", how="left")


def with_records(stats: DataFrame, records: DataFrame) -> DataFrame:
    """Left-join the passer-season's regular-season and postseason records."""
    return stats.join(records, on=["season", "QB"], how="left")


def enrich_summary(
    efficiency: DataFrame, headshots: DataFrame, teams: DataFrame, records: DataFrame
) -> DataFrame:
    """Join the lookups to the qualified efficiency rows and fill defaults:
    ``""`` for a missing headshot or logo and a dash for a missing record."""
    out = with_records(with_teams(with_headshots(efficiency, headshots), teams), records)
    return out.select(
        *[F.col(c) for c in schemas.SUMMARY.fieldNames()[:19]],
        with_default("headshot_url", "").alias("headshot_url"),
        with_default("team_logo_espn", "").alias("team_logo_espn"),
        F.col("team_color"),
        with_default("reg_record", DASH).alias("reg_record"),
        with_default("post_record", DASH).alias("post_record"),
    )


def passer_summary(
    current: DataFrame,
    schedules: DataFrame,
    rosters: DataFrame,
    teams: DataFrame,
    *,
    seasons: Iterable[int] = DEFAULT_SEASONS,
    game_type: str = db.REGULAR,
    weeks: tuple[int, int] | None = db.DEFAULT_WEEKS,
    min_attempts: int | None = None,
) -> DataFrame:
    """Per-passer efficiency of a selection, one row per (season, QB, Team).

    ``current`` holds current plays (one row per play). ``game_type`` is
    ``regular`` (REG plays within ``weeks``), ``postseason`` (POST plays of
    any week) or ``both`` (``weeks`` applied to every play). The threshold
    defaults to 5 attempts for the postseason and 150 otherwise. Records
    depend on the seasons only: they count every start of the selected
    seasons whatever the game type and weeks. An empty selection raises;
    when nobody qualifies, the result is empty with the full schema.
    """
    chosen = _check_seasons(seasons)
    cells = materialize(passer_game_cells(db.filter_seasons(current, chosen)))
    return summary_from_cells(cells, schedules, rosters, teams, chosen, game_type, weeks, min_attempts)


def summary_from_cells(
    cells: DataFrame,
    schedules: DataFrame,
    rosters: DataFrame,
    teams: DataFrame,
    seasons: Iterable[int],
    game_type: str = db.REGULAR,
    weeks: tuple[int, int] | None = db.DEFAULT_WEEKS,
    min_attempts: int | None = None,
) -> DataFrame:
    """The summary of one game selection from the cells of ``seasons``.
    The selection only looks at the week and season type, which are keys
    of the cells, so one set of cells serves every selection."""
    chosen = _check_seasons(seasons)
    threshold = db.resolve_min_attempts(game_type, min_attempts)
    efficiency = efficiency_from_partials(cells.where(db.game_filter(game_type, weeks)), threshold)
    headshots = season_headshots(db.filter_seasons(rosters, chosen))
    starters = game_starters(named_attempts(cells))
    results = starter_results(starters, completed_games(db.filter_seasons(schedules, chosen)))
    return enrich_summary(efficiency, headshots, team_lookup(teams), season_records(results))


def named_attempts(cells: DataFrame) -> DataFrame:
    """Each passer's attempts per team and game, from the cells."""
    attempts = cells.groupBy(*GAME_KEY, F.col("passer_player_name").alias("QB")).agg(
        F.sum("_named_attempts").alias("attempts")
    )
    return attempts.where(F.col("attempts") > 0)


def passer_game_cells(current: DataFrame) -> DataFrame:
    """Everything the summary needs from the plays, in one aggregation.

    One row per (season, week, season type, team, name, id) of named
    dropbacks with a team: the named pass attempts, with or without an EPA
    (who started the game), and the partial sums of the summary measures
    over the dropbacks that have an EPA.

    The result is small (a few rows per team and game) and feeds both the
    efficiency roll-up of any game selection and the starters;
    ``passer_summary`` checkpoints it, so the plays are scanned and
    deduplicated once for all of them, rather than once per branch of the
    plan.
    """
    rows = db.with_pressure(db.with_success(current)).where(
        db.is_dropback() & F.col("passer_player_name").isNotNull() & F.col("posteam").isNotNull()
    )
    cells = rows.groupBy(*GAME_KEY, "passer_player_name", "passer_player_id").agg(
        F.count(F.when(F.col("pass_attempt") == 1, F.lit(1))).alias("_named_attempts"),
        *selected_partials(F.col("epa").isNotNull()),
    )
    return cells
