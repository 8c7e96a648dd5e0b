"""Declared schemas of the input tables and of the main results.

Every input is read through one of these schemas, so a job sees the same
column names, order and types whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLAYS = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("play_id", T.LongType()),
        T.StructField("play_seq", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("season_type", T.StringType()),
        T.StructField("qtr", T.IntegerType()),
        T.StructField("posteam", T.StringType()),
        T.StructField("defteam", T.StringType()),
        T.StructField("play_type", T.StringType()),
        T.StructField("passer_player_name", T.StringType()),
        T.StructField("passer_player_id", T.StringType()),
        T.StructField("pass_attempt", T.IntegerType()),
        T.StructField("qb_scramble", T.IntegerType()),
        T.StructField("sack", T.IntegerType()),
        T.StructField("complete_pass", T.IntegerType()),
        T.StructField("interception", T.IntegerType()),
        T.StructField("touchdown", T.IntegerType()),
        T.StructField("epa", T.DoubleType()),
        T.StructField("cpoe", T.DoubleType()),
        T.StructField("air_yards", T.DoubleType()),
        T.StructField("yards_after_catch", T.DoubleType()),
        T.StructField("was_pressure", T.BooleanType()),
        T.StructField("time_to_throw", T.DoubleType()),
        T.StructField("desc", T.StringType()),
    ]
)

# A play is identified by its game and its number within the game; a
# delivery of it additionally by its arrival time.
PLAY_KEY = ["game_id", "play_id"]

SCHEDULES = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("gameday", T.DateType()),
        T.StructField("gametime", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("overtime", T.IntegerType()),
    ]
)

ROSTERS = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("game_type", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("jersey_number", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("headshot_url", T.StringType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_abbr", T.StringType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("team_nick", T.StringType()),
        T.StructField("team_conf", T.StringType()),
        T.StructField("team_division", T.StringType()),
        T.StructField("team_color", T.StringType()),
        T.StructField("team_color2", T.StringType()),
        T.StructField("team_logo_espn", T.StringType()),
    ]
)

# The 24 columns of the passer summary, in order.
SUMMARY = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("QB", T.StringType()),
        T.StructField("Team", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("epa_total", T.DoubleType()),
        T.StructField("epa_per_play", T.DoubleType()),
        T.StructField("cpoe", T.DoubleType()),
        T.StructField("completion_pct", T.DoubleType()),
        T.StructField("success_rate", T.DoubleType()),
        T.StructField("interceptions", T.LongType()),
        T.StructField("touchdowns", T.LongType()),
        T.StructField("sacks", T.LongType()),
        T.StructField("air_yards", T.DoubleType()),
        T.StructField("pressure_rate", T.DoubleType()),
        T.StructField("time_to_throw", T.DoubleType()),
        T.StructField("epa_clean", T.DoubleType()),
        T.StructField("epa_pressure", T.DoubleType()),
        T.StructField("pressure_drop", T.DoubleType()),
        T.StructField("headshot_url", T.StringType()),
        T.StructField("team_logo_espn", T.StringType()),
        T.StructField("team_color", T.StringType()),
        T.StructField("reg_record", T.StringType()),
        T.StructField("post_record", T.StringType()),
    ]
)

SUMMARY_KEY = ["season", "QB", "Team"]

# The 20 columns of the report, in report order: the summary without the
# player id, the team colour and the two records.
REPORT_COLUMNS = [
    "headshot_url",
    "team_logo_espn",
    "season",
    "QB",
    "Team",
    "attempts",
    "epa_per_play",
    "epa_total",
    "success_rate",
    "cpoe",
    "completion_pct",
    "touchdowns",
    "interceptions",
    "sacks",
    "air_yards",
    "epa_clean",
    "epa_pressure",
    "pressure_drop",
    "pressure_rate",
    "time_to_throw",
]

FLAG_COLUMNS = ["pass_attempt", "qb_scramble", "sack", "complete_pass", "interception", "touchdown"]
