"""Games whose plays and schedule do not fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_games(current: DataFrame, schedules: DataFrame) -> DataFrame:
    """One row per game and ``problem``, with the game's number of ``plays``.

    ``no_plays``: the game has a result but no play. ``no_schedule``: it has
    plays but is not scheduled, so nothing else can be said about it. The
    other problems need both: ``no_result`` (a score is missing),
    ``week_differs`` and ``type_differs`` (a play has another season, week or
    season type than the schedule), ``team_unknown`` (a play's team is
    neither of the two) and ``no_starter`` (one of the two has no named pass
    attempt, so nobody gets the win or loss).

    The plays are first counted per game, team, week and season type. Only
    these few rows per game meet the schedule."""
    attempt = (F.col("pass_attempt") == 1) & F.col("passer_player_name").isNotNull()
    sides = current.groupBy("game_id", "season", "week", "season_type", "posteam").agg(
        F.count(F.lit(1)).alias("_plays"), F.count_if(attempt).alias("_attempts")
    )
    games = schedules.select(
        "game_id", F.lit(True).alias("_listed"), F.col("season").alias("_season"), F.col("week").alias("_week"),
        F.when(F.col("game_type") == "REG", "REG").otherwise("POST").alias("_type"),
        "home_team", "away_team", (F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).alias("_result"),
    )
    team = F.col("posteam")
    some = lambda condition: F.coalesce(F.bool_or(condition), F.lit(False))
    started = lambda side: some((team == F.col(side)) & (F.col("_attempts") > 0))
    found = sides.join(games, "game_id", "full_outer").groupBy("game_id").agg(
        F.coalesce(F.sum("_plays"), F.lit(0)).cast("long").alias("plays"),
        some(F.col("_listed")).alias("_listed"),
        some(F.col("_result")).alias("_result"),
        some((F.col("season") != F.col("_season")) | (F.col("week") != F.col("_week"))).alias("_week"),
        some(F.col("season_type") != F.col("_type")).alias("_type"),
        some((team != F.col("home_team")) & (team != F.col("away_team"))).alias("_team"),
        (started("home_team") & started("away_team")).alias("_started"),
    )
    both = F.col("_listed") & (F.col("plays") > 0)
    problems = {
        "no_plays": F.col("_result") & (F.col("plays") == 0),
        "no_schedule": ~F.col("_listed"),
        "no_result": both & ~F.col("_result"),
        "week_differs": both & F.col("_week"),
        "type_differs": both & F.col("_type"),
        "team_unknown": both & F.col("_team"),
        "no_starter": both & ~F.col("_started"),
    }
    named = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in problems.items()]))
    return found.select("game_id", F.explode(named).alias("problem"), "plays")
