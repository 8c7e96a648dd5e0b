"""A small made-up feed that exercises the edge cases of the summary: NULL
ids, sacks, scrambles, ties, trades, missing teams, unscored games and
postseason plays. Names, ids and URLs are invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from passlens import schemas

# play_seq, season, week, season_type, posteam, name, id, pass_attempt, qb_scramble, epa, cpoe,
# air_yards, complete_pass, interception, touchdown, sack, was_pressure, time_to_throw
PLAYS = [
    (1, 2025, 1, "REG", "AAA", "A.Ace", None, 1, 0, 1.0, 10.0, 8.0, 1, 0, 1, 0, False, 2.5),
    (2, 2025, 1, "REG", "AAA", "A.Ace", "p1", 1, 0, -1.5, None, None, 0, 0, 0, 1, True, None),
    (3, 2025, 1, "REG", "AAA", "A.Ace", "p1", 0, 1, 1.0, None, None, 0, 0, 0, 0, None, None),
    (4, 2025, 2, "REG", "AAA", "A.Ace", "p1", 1, 0, 0.0, -20.0, 12.0, 0, 0, 0, 0, False, 3.0),
    (5, 2025, 1, "REG", "AAA", "B.Back", "p2", 1, 0, 0.5, 5.0, 4.0, 1, 0, 0, 0, True, 2.0),
    (6, 2025, 1, "REG", "BBB", "C.Cole", "p3", 1, 0, -4.0, -30.0, 20.0, 0, 1, 1, 0, False, 3.5),
    (7, 2025, 2, "REG", "BBB", "C.Cole", "p3", 1, 0, None, 0.0, 5.0, 1, 0, 0, 0, False, 2.0),
    (8, 2025, 2, "REG", "BBB", "D.Dunn", "p4", 1, 0, 0.5, None, None, 1, None, None, None, None, None),
    (9, 2025, 3, "REG", "CCC", "A.Ace", "p1", 1, 0, 0.25, 15.0, 6.0, 1, 0, 0, 0, False, 2.25),
    (10, 2025, 3, "REG", None, "A.Ace", "p1", 1, 0, -0.75, 0.0, 3.0, 0, 0, 0, 0, False, 2.0),
    (11, 2025, 19, "POST", "CCC", "A.Ace", "p1", 1, 0, 2.0, 25.0, 30.0, 1, 0, 1, 0, True, 3.0),
    (12, 2025, 1, "REG", "AAA", None, None, 0, 1, 0.75, None, None, 0, 0, 0, 0, True, None),
    (13, 2025, 1, "REG", "AAA", None, None, 0, 0, 0.25, None, None, 0, 0, 0, 0, None, None),
    (14, 2025, 4, "REG", "BBB", "C.Cole", "p3", 1, 0, 1.0, 10.0, 10.0, 1, 0, 0, 0, True, 2.5),
    (15, 2024, 1, "REG", "AAA", "A.Ace", "p1", 1, 0, -0.5, -5.0, 7.0, 0, 0, 0, 0, False, 2.75),
]

SCHEDULES = [
    # season, week, game_type, home_team, away_team, home_score, away_score
    (2025, 1, "REG", "AAA", "BBB", 24, 17),
    (2025, 2, "REG", "BBB", "AAA", 20, 20),
    (2025, 3, "REG", "BBB", "CCC", 10, 13),
    (2025, 4, "REG", "BBB", "AAA", None, None),
    (2025, 19, "WC", "CCC", "BBB", 14, 21),
]

ROSTERS = [
    # player_id, season, week, position, headshot_url
    ("p1", 2025, 1, "QB", None),
    ("p1", 2025, 2, "QB", "img/p1-b.png"),
    ("p1", 2025, 3, "QB", "img/p1-a.png"),
    ("p2", 2025, 1, "WR", "img/p2.png"),
    ("p3", 2024, 1, "QB", "img/p3.png"),
]

TEAMS = [
    ("AAA", "logo/aaa.png", "#112233"),
    ("BBB", None, "#445566"),
]

# The expected default summary with min_attempts=1, hand-derived.
EXPECTED_SUMMARY = [
    (2025, "A.Ace", "AAA", 3, "p1", 0.5, 0.12, -5.0, 0.25, 0.5, 0, 1, 1, 10.0, 0.25, 2.75, 0.667, -1.5, 2.167,
     "img/p1-b.png", "logo/aaa.png", "#112233", "2-0-1", "0-1"),
    (2025, "A.Ace", "CCC", 1, "p1", 0.25, 0.25, 15.0, 1.0, 1.0, 0, 0, 0, 6.0, 0.0, 2.25, 0.25, None, None,
     "img/p1-b.png", "", None, "2-0-1", "0-1"),
    (2025, "B.Back", "AAA", 1, "p2", 0.5, 0.5, 5.0, 1.0, 1.0, 0, 0, 0, 4.0, 1.0, 2.0, None, 0.5, None,
     "", "logo/aaa.png", "#112233", "—", "—"),
    (2025, "C.Cole", "BBB", 2, "p3", -3.0, -1.5, -10.0, 0.5, 0.5, 1, 1, 0, 15.0, 0.5, 3.0, -4.0, 1.0, -5.0,
     "", "", None, "0-1-1", "—"),
    (2025, "D.Dunn", "BBB", 1, "p4", 0.5, 0.5, None, 1.0, 1.0, 0, 0, 0, None, 0.0, None, 0.5, None, None,
     "", "", None, "—", "—"),
]

BASE_TIME = dt.datetime(2025, 9, 7, 17, 0, 0, tzinfo=dt.timezone.utc)


def plays_df(spark: SparkSession, rows=PLAYS) -> DataFrame:
    out = []
    for r in rows:
        seq, season, week, stype, team = r[:5]
        out.append(
            {
                "game_id": f"{season}_{week:02d}_G",
                "play_id": seq,
                "play_seq": seq,
                "ingested_at": BASE_TIME + dt.timedelta(seconds=seq),
                "season": season,
                "week": week,
                "season_type": stype,
                "qtr": 1,
                "posteam": team,
                "defteam": "ZZZ",
                "play_type": "pass",
                "passer_player_name": r[5],
                "passer_player_id": r[6],
                "pass_attempt": r[7],
                "qb_scramble": r[8],
                "sack": r[15],
                "complete_pass": r[12],
                "interception": r[13],
                "touchdown": r[14],
                "epa": r[9],
                "cpoe": r[10],
                "air_yards": r[11],
                "yards_after_catch": None,
                "was_pressure": r[16],
                "time_to_throw": r[17],
                "desc": f"play {seq}",
            }
        )
    return spark.createDataFrame([tuple(d[f] for f in schemas.PLAYS.fieldNames()) for d in out], schemas.PLAYS)


def schedules_df(spark: SparkSession, rows=SCHEDULES) -> DataFrame:
    full = [
        (f"{s}_{w:02d}_{a}_{h}", s, gt, w, None, "13:00", a, as_, h, hs, "Home", None)
        for (s, w, gt, h, a, hs, as_) in rows
    ]
    return spark.createDataFrame(full, schemas.SCHEDULES)


def rosters_df(spark: SparkSession, rows=ROSTERS) -> DataFrame:
    full = [(pid, s, w, "REG", "AAA", pos, "Made Up", 1, "ACT", url) for (pid, s, w, pos, url) in rows]
    return spark.createDataFrame(full, schemas.ROSTERS)


def teams_df(spark: SparkSession, rows=TEAMS) -> DataFrame:
    full = [(abbr, "Name", "Nick", "C", "C East", color, None, logo) for (abbr, logo, color) in rows]
    return spark.createDataFrame(full, schemas.TEAMS)
