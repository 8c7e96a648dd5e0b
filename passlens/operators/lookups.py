"""Small lookups that decorate passer rows: headshots and team colours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_roster(rosters: DataFrame, position: str = "QB") -> DataFrame:
    """Roster rows of one position that name a player and have a headshot."""
    return rosters.where(
        (F.col("position") == position) & F.col("player_id").isNotNull() & F.col("headshot_url").isNotNull()
    )


def season_headshots(rosters: DataFrame, position: str = "QB") -> DataFrame:
    """One headshot URL per (player_id, season): the one listed in the
    earliest week, ties going to the lowest URL.

    Rosters are player-weeks, so each window partition holds at most a
    season's weeks of one player; repeated roster rows change nothing."""
    w = Window.partitionBy("player_id", "season").orderBy("week", "headshot_url")
    return (
        filter_roster(rosters, position)
        .select("player_id", "season", "week", "headshot_url")
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("player_id", "season", "headshot_url")
    )


def team_lookup(teams: DataFrame) -> DataFrame:
    """Logo and colour per team; teams without a logo are left out."""
    return teams.where(F.col("team_logo_espn").isNotNull()).select("team_abbr", "team_logo_espn", "team_color")
