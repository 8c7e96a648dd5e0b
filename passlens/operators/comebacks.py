"""Wins after being behind late in the game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passlens.operators.records import completed_games, game_attempts, game_starters, starter_results

START = ["season", "season_type", "QB", "game_id", "week", "posteam", "w"]


def late_leads(current: DataFrame, context: DataFrame) -> DataFrame:
    """Per game and team with the ball, the most points by which it was
    behind (``trailed``) and ahead (``led``) before a play of the fourth
    quarter or overtime; NULL if it never was."""
    late = current.where((F.col("qtr") >= 4) & F.col("posteam").isNotNull()).select("game_id", "play_id", "posteam")
    lead = F.col("score_differential")
    placed = late.join(context.where(lead != 0).select("game_id", "play_id", "score_differential"), ["game_id", "play_id"])
    # Greatest values are the same however often a context row arrived.
    return placed.groupBy("game_id", "posteam").agg(
        F.max(F.when(lead < 0, -lead)).alias("trailed"), F.max(F.when(lead > 0, lead)).alias("led")
    )


def comeback_wins(current: DataFrame, context: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per season, season type and starting passer: starts, wins, starts in
    which the team was behind in the fourth quarter or overtime
    (``behind_late``), how many of those it won (``comebacks``), and the
    largest deficit made up.

    A team was behind if it trailed with the ball or the other team led with
    it. Each game has a few rows of leads, so nothing here grows with the
    plays of a game or the starts of a passer."""
    starts = starter_results(game_starters(game_attempts(current)), completed_games(schedules)).select(*START)
    leads = late_leads(current, context).withColumnRenamed("posteam", "_with_ball")
    behind = F.when(F.col("_with_ball") == F.col("posteam"), F.col("trailed")).otherwise(F.col("led"))
    each = starts.join(leads, "game_id", "left").groupBy(*START).agg(F.max(behind).alias("behind"))
    late, won = F.col("behind").isNotNull(), F.col("w") == 1
    return each.groupBy("season", "season_type", "QB").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(won).alias("wins"), F.count_if(late).alias("behind_late"),
        F.count_if(late & won).alias("comebacks"), F.max(F.when(won, F.col("behind"))).cast("int").alias("biggest_comeback"),
    )
