"""Game starters and their win-loss-tie records.

A passer's record counts the completed games they started, where the
starter of a team in a game is the passer with the most pass attempts.
Records are keyed by display name, as the views that show them are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passlens.functions.expressions import record_string
from passlens.operators.dropbacks import filter_attempts

GAME_KEY = ["season", "week", "season_type", "posteam"]


def completed_games(schedules: DataFrame) -> DataFrame:
    """Games with both final scores, tagged ``REG`` when the game type is
    exactly ``REG`` and ``POST`` otherwise (a missing type included)."""
    return schedules.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        "game_id",
        "season",
        "week",
        "game_type",
        F.when(F.col("game_type").eqNullSafe(F.lit("REG")), F.lit("REG")).otherwise(F.lit("POST")).alias("season_type"),
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    )


def team_games(games: DataFrame) -> DataFrame:
    """Both sides of every completed game, one row per team and game, with
    the score from that team's side. One pass over the games: each row is
    expanded into its home and away side."""
    home = F.struct(
        F.col("home_team").alias("posteam"),
        F.col("home_score").alias("team_score"),
        F.col("away_score").alias("opponent_score"),
    )
    away = F.struct(
        F.col("away_team").alias("posteam"),
        F.col("away_score").alias("team_score"),
        F.col("home_score").alias("opponent_score"),
    )
    return games.select(
        "game_id", "season", "week", "season_type", F.inline(F.array(home, away))
    )


def with_outcome(team_side: DataFrame) -> DataFrame:
    """0/1 flags ``w``, ``l`` and ``t`` from the team's side of the score."""
    return team_side.withColumns(
        {
            "w": (F.col("team_score") > F.col("opponent_score")).cast("int"),
            "l": (F.col("team_score") < F.col("opponent_score")).cast("int"),
            "t": (F.col("team_score") == F.col("opponent_score")).cast("int"),
        }
    )


def game_attempts(current: DataFrame) -> DataFrame:
    """Pass attempts per passer, team and game, from named attempts with or
    without an EPA; plays without a team are left out."""
    return (
        filter_attempts(current)
        .where(F.col("posteam").isNotNull())
        .groupBy(*GAME_KEY, F.col("passer_player_name").alias("QB"))
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def game_starters(attempts: DataFrame) -> DataFrame:
    """The passer with the most attempts per team and game, ties going to
    the lowest name. The filter on the row number lets Spark keep only the
    top row of each group before and after its shuffle."""
    w = Window.partitionBy(*GAME_KEY).orderBy(F.col("attempts").desc(), F.col("QB").asc())
    return (
        attempts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*GAME_KEY, "QB", "attempts")
    )


def starter_results(starters: DataFrame, games: DataFrame) -> DataFrame:
    """Each starter matched to the completed game their team played that
    season, week and season type, with the outcome from the team's side.
    Starters without a completed game give no row."""
    sides = team_games(games)
    joined = starters.join(sides, on=GAME_KEY, how="inner")
    return with_outcome(joined).select(
        "game_id", "posteam", "season", "week", "season_type", "QB", "team_score", "opponent_score", "w", "l", "t"
    )


def win_loss_totals(results: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Wins, losses and ties summed per key, with the ``W-L[-T]`` text."""
    keys = keys or ["season", "QB", "season_type"]
    totals = results.groupBy(*keys).agg(
        F.sum("w").cast("long").alias("wins"),
        F.sum("l").cast("long").alias("losses"),
        F.sum("t").cast("long").alias("ties"),
    )
    return totals.withColumn("record", record_string("wins", "losses", "ties"))


def passer_records(current: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each passer's win-loss-tie record as a starter per season and season
    type, from current plays of any season and the completed games."""
    starters = game_starters(game_attempts(current))
    results = starter_results(starters, completed_games(schedules))
    return win_loss_totals(results).select("season", "QB", "season_type", "wins", "losses", "ties", "record")


def pivot_records(records: DataFrame) -> DataFrame:
    """One row per (season, QB) with the regular-season and the postseason
    record side by side; a missing side is NULL."""
    return records.groupBy("season", "QB").agg(
        F.max(F.when(F.col("season_type") == "REG", F.col("record"))).alias("reg_record"),
        F.max(F.when(F.col("season_type") == "POST", F.col("record"))).alias("post_record"),
    )


def season_records(results: DataFrame) -> DataFrame:
    """Each passer-season's regular-season and postseason record side by
    side, straight from the starter results: one aggregation gives what
    ``pivot_records(win_loss_totals(results))`` gives in two."""
    totals = results.groupBy("season", "QB").agg(
        *[
            F.sum(F.when(F.col("season_type") == kind, F.col(flag))).cast("long").alias(f"_{flag}_{kind}")
            for kind in ("REG", "POST")
            for flag in ("w", "l", "t")
        ]
    )

    def record(kind: str):
        w, l, t = (F.col(f"_{flag}_{kind}") for flag in ("w", "l", "t"))
        return F.when(w.isNotNull(), record_string(w, l, t))

    return totals.select("season", "QB", record("REG").alias("reg_record"), record("POST").alias("post_record"))


def team_records(games: DataFrame) -> DataFrame:
    """Win-loss-tie records of every team per season and season type, each
    completed game counting once for each side."""
    sides = with_outcome(team_games(games)).withColumnRenamed("posteam", "team")
    return win_loss_totals(sides, ["season", "season_type", "team"]).select(
        "season", "season_type", "team", "wins", "losses", "ties", "record"
    )


def team_starter_counts(starters: DataFrame) -> DataFrame:
    """Per team, season and season type: games with a starter, distinct
    starters, and the starts of the most frequent one."""
    per_passer = starters.groupBy("season", "season_type", "posteam", "QB").agg(F.count(F.lit(1)).alias("_starts"))
    return per_passer.groupBy("season", "season_type", "posteam").agg(
        F.sum("_starts").cast("long").alias("games"),
        F.count(F.lit(1)).alias("starters"),
        F.max("_starts").cast("long").alias("top_starts"),
    )
