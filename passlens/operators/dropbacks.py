"""Selections of plays: dropbacks, game filters and attempt rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGULAR = "regular"
POSTSEASON = "postseason"
BOTH = "both"
GAME_TYPES = (REGULAR, POSTSEASON, BOTH)

DEFAULT_WEEKS = (1, 18)
DEFAULT_MIN_ATTEMPTS = 150
POSTSEASON_MIN_ATTEMPTS = 5

# Columns a dropback keeps, in order.
DROPBACK_COLUMNS = [
    "game_id",
    "play_id",
    "play_seq",
    "season",
    "week",
    "season_type",
    "posteam",
    "passer_player_name",
    "passer_player_id",
    "pass_attempt",
    "qb_scramble",
    "epa",
    "cpoe",
    "air_yards",
    "complete_pass",
    "interception",
    "touchdown",
    "sack",
    "was_pressure",
    "time_to_throw",
]


def is_dropback() -> F.Column:
    return (F.col("pass_attempt") == 1) | (F.col("qb_scramble") == 1)


def filter_dropbacks(plays: DataFrame) -> DataFrame:
    """Pass attempts and scrambles that have a passer name and an EPA."""
    return plays.where(is_dropback() & F.col("passer_player_name").isNotNull() & F.col("epa").isNotNull())


def game_filter(game_type: str = REGULAR, weeks: tuple[int, int] | None = DEFAULT_WEEKS) -> F.Column:
    """The game selection as a predicate. Regular season: ``REG`` plays
    within the week range. Postseason: ``POST`` plays of any week. Both:
    the week range only, whatever the season type."""
    if game_type not in GAME_TYPES:
        raise ValueError(f"game_type must be one of {GAME_TYPES}, got {game_type!r}")
    if game_type == POSTSEASON:
        return F.col("season_type") == "POST"
    cond = F.lit(True)
    if game_type == REGULAR:
        cond = F.col("season_type") == "REG"
    if weeks is not None:
        cond = cond & F.col("week").between(int(weeks[0]), int(weeks[1]))
    return cond


def filter_games(plays: DataFrame, game_type: str = REGULAR, weeks: tuple[int, int] | None = DEFAULT_WEEKS) -> DataFrame:
    """Keep the plays of the game selection (see ``game_filter``)."""
    return plays.where(game_filter(game_type, weeks))


def filter_seasons(plays: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    if seasons is None:
        return plays
    seasons = sorted({int(s) for s in seasons})
    if not seasons:
        raise ValueError("at least one season must be selected")
    return plays.where(F.col("season").isin(seasons))


def with_success(plays: DataFrame) -> DataFrame:
    """``success``: 1.0 when the play gained expected points, else 0.0."""
    return plays.withColumn("success", (F.col("epa") > 0).cast("double"))


def with_pressure(plays: DataFrame) -> DataFrame:
    """``pressured``: true only when ``was_pressure`` is true; unknown is clean."""
    return plays.withColumn("pressured", F.col("was_pressure").eqNullSafe(F.lit(True)))


def dropbacks(current: DataFrame) -> DataFrame:
    """Named dropbacks with an EPA, flagged with success and pressure.

    ``current`` holds current plays (one row per play). Plays without a team
    are kept; grouped views that key on the team drop them themselves.
    """
    return with_pressure(with_success(filter_dropbacks(current).select(*DROPBACK_COLUMNS)))


def filter_attempts(current: DataFrame) -> DataFrame:
    """Named pass attempts, with or without an EPA: the rows that decide
    who started a game."""
    return current.where((F.col("pass_attempt") == 1) & F.col("passer_player_name").isNotNull())


def resolve_min_attempts(game_type: str, min_attempts: int | None) -> int:
    """The attempt threshold: 5 for the postseason and 150 otherwise, unless
    given explicitly."""
    if min_attempts is not None:
        return int(min_attempts)
    return POSTSEASON_MIN_ATTEMPTS if game_type == POSTSEASON else DEFAULT_MIN_ATTEMPTS
