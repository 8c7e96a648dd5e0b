"""The jobs of ``passlens.plans.jobs`` restated as plain SQL.

Each constant is one self-contained query over views named ``plays``,
``schedules``, ``rosters`` and ``teams``, written in the SQL dialect of
DuckDB. They state what a job returns independently of the Spark plan, and
the tests compare the two. Decimal rounding is written as ``round_even`` of
the scaled value, which rounds exact halves to the even digit.
"""

from __future__ import annotations

# --- shared building blocks (common table expressions) ---------------------

_CURRENT = """
current_plays AS (
  SELECT * FROM plays
  QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
)"""

_DROPBACKS = (
    _CURRENT
    + """,
dropbacks AS (
  SELECT game_id, play_id, play_seq, season, week, season_type, posteam, passer_player_name,
    passer_player_id, pass_attempt, qb_scramble, epa, cpoe, air_yards, complete_pass, interception,
    touchdown, sack, was_pressure, time_to_throw,
    CASE WHEN epa > 0 THEN 1.0 ELSE 0.0 END AS success,
    coalesce(was_pressure, false) AS pressured
  FROM current_plays
  WHERE (pass_attempt = 1 OR qb_scramble = 1) AND passer_player_name IS NOT NULL AND epa IS NOT NULL
)"""
)

_RECORDS = """,
game_attempts AS (
  SELECT season, week, season_type, posteam, passer_player_name AS QB, count(*) AS attempts
  FROM current_plays
  WHERE pass_attempt = 1 AND passer_player_name IS NOT NULL AND posteam IS NOT NULL
  GROUP BY ALL
),
game_starters AS (
  SELECT * FROM game_attempts
  QUALIFY row_number() OVER (PARTITION BY season, week, season_type, posteam ORDER BY attempts DESC, QB) = 1
),
completed_games AS (
  SELECT game_id, season, week, game_type,
    CASE WHEN game_type = 'REG' THEN 'REG' ELSE 'POST' END AS season_type,
    home_team, away_team, home_score, away_score
  FROM schedules WHERE home_score IS NOT NULL AND away_score IS NOT NULL
),
team_games AS (
  SELECT game_id, season, week, season_type, home_team AS posteam, home_score AS team_score, away_score AS opponent_score
  FROM completed_games
  UNION ALL
  SELECT game_id, season, week, season_type, away_team, away_score, home_score FROM completed_games
),
starter_results AS (
  SELECT g.game_id, s.posteam, s.season, s.week, s.season_type, s.QB, g.team_score, g.opponent_score,
    CAST(g.team_score > g.opponent_score AS INTEGER) AS w,
    CAST(g.team_score < g.opponent_score AS INTEGER) AS l,
    CAST(g.team_score = g.opponent_score AS INTEGER) AS t
  FROM game_starters s JOIN team_games g USING (season, week, season_type, posteam)
),
passer_records AS (
  SELECT season, QB, season_type, sum(w)::BIGINT AS wins, sum(l)::BIGINT AS losses, sum(t)::BIGINT AS ties,
    CASE WHEN sum(t) > 0 THEN printf('%d-%d-%d', sum(w), sum(l), sum(t)) ELSE printf('%d-%d', sum(w), sum(l)) END AS record
  FROM starter_results GROUP BY ALL
),
pivot_records AS (
  SELECT season, QB,
    max(record) FILTER (WHERE season_type = 'REG') AS reg_record,
    max(record) FILTER (WHERE season_type = 'POST') AS post_record
  FROM passer_records GROUP BY ALL
),
season_headshots AS (
  SELECT player_id, season, headshot_url FROM rosters
  WHERE position = 'QB' AND player_id IS NOT NULL AND headshot_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY week, headshot_url) = 1
),
team_lookup AS (
  SELECT team_abbr, team_logo_espn, team_color FROM teams WHERE team_logo_espn IS NOT NULL
)"""


def _summary_ctes(where: str, min_attempts: int) -> str:
    """The summary as a CTE named ``summary``; ``where`` selects dropbacks."""
    return (
        "WITH "
        + _DROPBACKS
        + _RECORDS
        + f""",
selected AS (SELECT * FROM dropbacks WHERE posteam IS NOT NULL AND {where}),
efficiency AS (
  SELECT season, passer_player_name AS QB, posteam AS Team,
    coalesce(sum(pass_attempt), 0)::BIGINT AS attempts,
    arg_min(passer_player_id, play_seq) FILTER (WHERE passer_player_id IS NOT NULL) AS player_id,
    round_even(sum(epa) * 100, 0) / 100 + 0.0 AS epa_total,
    round_even(avg(epa) * 100, 0) / 100 + 0.0 AS epa_per_play,
    round_even(avg(cpoe) * 100, 0) / 100 + 0.0 AS cpoe,
    round_even(avg(complete_pass) * 100, 0) / 100 + 0.0 AS completion_pct,
    round_even(avg(success) * 100, 0) / 100 + 0.0 AS success_rate,
    coalesce(sum(interception), 0)::BIGINT AS interceptions,
    coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
    coalesce(sum(sack), 0)::BIGINT AS sacks,
    round_even(avg(air_yards) * 100, 0) / 100 + 0.0 AS air_yards,
    round_even(avg(pressured::DOUBLE) * 100, 0) / 100 + 0.0 AS pressure_rate,
    round_even(avg(time_to_throw) * 100, 0) / 100 + 0.0 AS time_to_throw,
    avg(epa) FILTER (WHERE NOT pressured) AS clean,
    avg(epa) FILTER (WHERE pressured) AS pressure
  FROM selected GROUP BY ALL
  HAVING coalesce(sum(pass_attempt), 0) >= {int(min_attempts)}
),
summary AS (
  SELECT e.season, e.QB, e.Team, e.attempts, e.player_id, e.epa_total, e.epa_per_play, e.cpoe,
    e.completion_pct, e.success_rate, e.interceptions, e.touchdowns, e.sacks, e.air_yards,
    e.pressure_rate, e.time_to_throw,
    round_even(e.clean * 1000, 0) / 1000 + 0.0 AS epa_clean,
    round_even(e.pressure * 1000, 0) / 1000 + 0.0 AS epa_pressure,
    round_even((e.clean - e.pressure) * 1000, 0) / 1000 + 0.0 AS pressure_drop,
    coalesce(h.headshot_url, '') AS headshot_url,
    coalesce(t.team_logo_espn, '') AS team_logo_espn,
    t.team_color,
    coalesce(r.reg_record, '—') AS reg_record,
    coalesce(r.post_record, '—') AS post_record
  FROM efficiency e
  LEFT JOIN season_headshots h ON h.player_id = e.player_id AND h.season = e.season
  LEFT JOIN team_lookup t ON t.team_abbr = e.Team
  LEFT JOIN pivot_records r ON r.season = e.season AND r.QB = e.QB
)
"""
    )


_SEASONS_ALL = "season BETWEEN 2016 AND 2025"
_DEFAULT = _summary_ctes("season = 2025 AND season_type = 'REG' AND week BETWEEN 1 AND 18", 150)
_ALL_SEASONS = _summary_ctes(f"{_SEASONS_ALL} AND season_type = 'REG' AND week BETWEEN 1 AND 18", 150)
_POSTSEASON = _summary_ctes(f"{_SEASONS_ALL} AND season_type = 'POST'", 5)
_ALL_GAMES = _summary_ctes(f"{_SEASONS_ALL} AND week BETWEEN 1 AND 22", 150)

PASSER_SUMMARY = _DEFAULT + "SELECT * FROM summary"
PASSER_SUMMARY_ALL_SEASONS = _ALL_SEASONS + "SELECT * FROM summary"
PASSER_SUMMARY_POSTSEASON = _POSTSEASON + "SELECT * FROM summary"
PASSER_SUMMARY_ALL_GAMES = _ALL_GAMES + "SELECT * FROM summary"

# --- building blocks ---------------------------------------------------------

CURRENT_PLAYS = "WITH " + _CURRENT + " SELECT * FROM current_plays"
DROPBACKS = "WITH " + _DROPBACKS + " SELECT * FROM dropbacks"
_WITH_RECORDS = "WITH " + _CURRENT + _RECORDS + " "
GAME_ATTEMPTS = _WITH_RECORDS + "SELECT * FROM game_attempts"
GAME_STARTERS = _WITH_RECORDS + "SELECT * FROM game_starters"
COMPLETED_GAMES = _WITH_RECORDS + "SELECT * FROM completed_games"
STARTER_RESULTS = _WITH_RECORDS + "SELECT * FROM starter_results"
PASSER_RECORDS = _WITH_RECORDS + "SELECT * FROM passer_records"
PIVOT_RECORDS = _WITH_RECORDS + "SELECT * FROM pivot_records"
SEASON_HEADSHOTS = _WITH_RECORDS + "SELECT * FROM season_headshots"
TEAM_LOOKUP = _WITH_RECORDS + "SELECT * FROM team_lookup"

TEAM_RECORDS = (
    _WITH_RECORDS
    + """
SELECT season, season_type, posteam AS team,
  count(*) FILTER (WHERE team_score > opponent_score) AS wins,
  count(*) FILTER (WHERE team_score < opponent_score) AS losses,
  count(*) FILTER (WHERE team_score = opponent_score) AS ties,
  CASE WHEN count(*) FILTER (WHERE team_score = opponent_score) > 0
    THEN printf('%d-%d-%d', count(*) FILTER (WHERE team_score > opponent_score),
      count(*) FILTER (WHERE team_score < opponent_score), count(*) FILTER (WHERE team_score = opponent_score))
    ELSE printf('%d-%d', count(*) FILTER (WHERE team_score > opponent_score),
      count(*) FILTER (WHERE team_score < opponent_score)) END AS record
FROM team_games GROUP BY ALL"""
)

TEAM_STARTER_COUNTS = (
    _WITH_RECORDS
    + """,
per_passer AS (SELECT season, season_type, posteam, QB, count(*) AS starts FROM game_starters GROUP BY ALL)
SELECT season, season_type, posteam, sum(starts)::BIGINT AS games, count(*) AS starters, max(starts) AS top_starts
FROM per_passer GROUP BY ALL"""
)

_STATS_SELECT = """
  SELECT season, passer_player_name AS QB, posteam AS Team,
    coalesce(sum(pass_attempt), 0)::BIGINT AS attempts,
    arg_min(passer_player_id, play_seq) FILTER (WHERE passer_player_id IS NOT NULL) AS player_id,
    sum(epa) AS epa_total, avg(epa) AS epa_per_play, avg(cpoe) AS cpoe, avg(complete_pass) AS completion_pct,
    avg(success) AS success_rate, coalesce(sum(interception), 0)::BIGINT AS interceptions,
    coalesce(sum(touchdown), 0)::BIGINT AS touchdowns, coalesce(sum(sack), 0)::BIGINT AS sacks,
    avg(air_yards) AS air_yards, avg(pressured::DOUBLE) AS pressure_rate, avg(time_to_throw) AS time_to_throw
  FROM dropbacks WHERE posteam IS NOT NULL GROUP BY ALL"""

PASSER_STATS = "WITH " + _DROPBACKS + _STATS_SELECT

PRESSURE_SPLIT = (
    "WITH "
    + _DROPBACKS
    + """,
split AS (
  SELECT season, passer_player_name AS QB, posteam AS Team,
    avg(epa) FILTER (WHERE NOT pressured) AS clean, avg(epa) FILTER (WHERE pressured) AS pressure
  FROM dropbacks WHERE posteam IS NOT NULL GROUP BY ALL
)
SELECT season, QB, Team,
  round_even(clean * 1000, 0) / 1000 + 0.0 AS epa_clean,
  round_even(pressure * 1000, 0) / 1000 + 0.0 AS epa_pressure,
  round_even((clean - pressure) * 1000, 0) / 1000 + 0.0 AS pressure_drop
FROM split"""
)

# --- league views of the default summary -------------------------------------

_MEAN2 = "avg(round_even({c} * 100, 0)) / 100"

LEAGUE_SNAPSHOT = _DEFAULT + f"SELECT count(*) AS qualifying_rows, {_MEAN2.format(c='epa_per_play')} AS avg_epa_per_play FROM summary"

LEAGUE_AVERAGE = (
    _DEFAULT
    + f"""SELECT 'epa_per_play' AS metric, {_MEAN2.format(c='epa_per_play')} AS average FROM summary
UNION ALL SELECT 'success_rate', {_MEAN2.format(c='success_rate')} FROM summary"""
)


def _leaders(source: str, by_season: bool) -> str:
    parts = []
    for metric in ("epa_per_play", "cpoe", "touchdowns", "success_rate"):
        if by_season:
            parts.append(
                f"""SELECT s.season, '{metric}' AS metric, coalesce(b.QB, 'N/A') AS QB, b.Team, b.value
FROM (SELECT DISTINCT season FROM {source}) s
LEFT JOIN (SELECT season, QB, Team, CAST({metric} AS DOUBLE) AS value FROM {source} WHERE {metric} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season ORDER BY {metric} DESC, QB, Team) = 1) b ON b.season = s.season"""
            )
        else:
            parts.append(
                f"""SELECT '{metric}' AS metric, b.season, coalesce(b.QB, 'N/A') AS QB, b.Team, b.value
FROM (SELECT count(*) AS n FROM {source}) s
LEFT JOIN (SELECT season, QB, Team, CAST({metric} AS DOUBLE) AS value FROM {source} WHERE {metric} IS NOT NULL
  ORDER BY {metric} DESC, season, QB, Team LIMIT 1) b ON true
WHERE s.n > 0"""
            )
    return "\nUNION ALL\n".join(parts)


LEAGUE_LEADERS = _DEFAULT + _leaders("summary", by_season=False)


def _ranking(metric: str) -> str:
    return (
        _DEFAULT
        + f""", latest AS (SELECT * FROM summary WHERE season = (SELECT max(season) FROM summary)),
centre AS (SELECT {_MEAN2.format(c=metric)} AS league_average FROM latest)
SELECT CAST(row_number() OVER (ORDER BY {metric} DESC, season, QB, Team) AS INTEGER) AS rank,
  season, QB, Team, QB || '  ·  ' || Team || '  (' || reg_record || ')' AS label,
  {metric} AS metric_value, league_average, {metric} - league_average AS vs_league,
  CASE WHEN {metric} - league_average > 0 THEN 'above' WHEN {metric} - league_average < 0 THEN 'below' ELSE 'at' END AS side,
  epa_per_play, success_rate, attempts, touchdowns, interceptions, reg_record AS record
FROM latest, centre"""
    )


EPA_RANKING = _ranking("epa_per_play")
SUCCESS_RANKING = _ranking("success_rate")

_POINTS = """, points AS (
  SELECT season, QB, Team, cpoe, epa_per_play, success_rate, CAST(attempts AS DOUBLE) AS size_value,
    reg_record AS record, epa_clean, epa_pressure, pressure_drop, pressure_rate, time_to_throw
  FROM summary WHERE season = (SELECT max(season) FROM summary) AND cpoe IS NOT NULL
),
centre AS (
  SELECT {epa} AS epa_mean, {cpoe} AS cpoe_mean, {succ} AS success_mean,
    min(epa_per_play) AS epa_min, max(epa_per_play) AS epa_max, min(cpoe) AS cpoe_min, max(cpoe) AS cpoe_max
  FROM points
)
""".format(epa=_MEAN2.format(c="epa_per_play"), cpoe=_MEAN2.format(c="cpoe"), succ=_MEAN2.format(c="success_rate"))

ACCURACY_POINTS = _DEFAULT + _POINTS + "SELECT * FROM points"
ACCURACY_SUMMARY = (
    _DEFAULT
    + _POINTS
    + """SELECT epa_mean, cpoe_mean, success_mean, epa_min, epa_max, epa_max - epa_min AS epa_range,
  cpoe_min, cpoe_max, cpoe_max - cpoe_min AS cpoe_range, (cpoe_mean + cpoe_max) / 2 AS cpoe_right,
  (cpoe_mean + cpoe_min) / 2 AS cpoe_left, (epa_mean + epa_max) / 2 AS epa_top, (epa_mean + epa_min) / 2 AS epa_bottom
FROM centre"""
)
ACCURACY_QUADRANTS = (
    _DEFAULT
    + _POINTS
    + """SELECT season, QB, Team, cpoe, epa_per_play,
  CASE WHEN cpoe >= cpoe_mean AND epa_per_play >= epa_mean THEN 'accurate_and_efficient'
       WHEN cpoe >= cpoe_mean THEN 'accurate_only'
       WHEN epa_per_play >= epa_mean THEN 'efficient_only'
       ELSE 'neither' END AS quadrant
FROM points, centre"""
)

# --- views of the all-seasons summary -----------------------------------------

_REPORT_COLUMNS = (
    "headshot_url, team_logo_espn, season, QB, Team, attempts, epa_per_play, epa_total, success_rate, cpoe, "
    "completion_pct, touchdowns, interceptions, sacks, air_yards, epa_clean, epa_pressure, pressure_drop, "
    "pressure_rate, time_to_throw"
)

REPORT_TABLE = (
    _ALL_SEASONS
    + f"""SELECT CAST(row_number() OVER (ORDER BY season DESC, epa_per_play DESC, QB, Team) AS INTEGER) AS report_order,
  {_REPORT_COLUMNS} FROM summary"""
)


def _fmt(col: str, spec: str, suffix: str = "", scale: str = "") -> str:
    return f"CASE WHEN {col} IS NULL THEN '—' ELSE printf('{spec}', {col}{scale}) || '{suffix}' END AS {col}"


FORMATTED_REPORT = (
    _ALL_SEASONS
    + """, report AS (
  SELECT CAST(row_number() OVER (ORDER BY season DESC, epa_per_play DESC, QB, Team) AS INTEGER) AS report_order, *
  FROM summary
)
SELECT report_order, season, QB, Team, attempts, touchdowns, interceptions, sacks, """
    + ", ".join(
        [
            _fmt("epa_per_play", "%+.2f"),
            _fmt("epa_total", "%+.1f"),
            _fmt("success_rate", "%.1f", "%", " * 100"),
            _fmt("cpoe", "%+.2f"),
            _fmt("completion_pct", "%.1f", "%", " * 100"),
            _fmt("air_yards", "%.1f"),
            _fmt("epa_clean", "%+.3f"),
            _fmt("epa_pressure", "%+.3f"),
            _fmt("pressure_drop", "%.3f"),
            _fmt("pressure_rate", "%.1f", "%", " * 100"),
            _fmt("time_to_throw", "%.2f", "s"),
        ]
    )
    + " FROM report"
)

LEADERS_BY_SEASON = _ALL_SEASONS + _leaders("summary", by_season=True)

LEAGUE_AVERAGE_BY_SEASON = (
    _ALL_SEASONS
    + f"""SELECT season, count(*) AS qualifying_rows, {_MEAN2.format(c='epa_per_play')} AS avg_epa_per_play,
  {_MEAN2.format(c='success_rate')} AS avg_success_rate FROM summary GROUP BY season"""
)

DISTINCT_SEASONS = (
    _ALL_SEASONS
    + "SELECT season, CAST(row_number() OVER (ORDER BY season DESC) AS INTEGER) AS position FROM (SELECT DISTINCT season FROM summary)"
)

DISTINCT_PASSERS = (
    _ALL_SEASONS
    + "SELECT QB, CAST(row_number() OVER (ORDER BY QB) AS INTEGER) AS position FROM (SELECT DISTINCT QB FROM summary)"
)

_AVERAGES = f""", averages AS (
  SELECT QB, {_MEAN2.format(c='epa_per_play')} AS avg_epa_per_play, count(DISTINCT season) AS seasons
  FROM summary GROUP BY QB
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_epa_per_play DESC, QB) AS INTEGER) AS rank, QB, avg_epa_per_play
  FROM averages ORDER BY avg_epa_per_play DESC, QB LIMIT 5
)
"""

PASSER_AVERAGE = _ALL_SEASONS + _AVERAGES + "SELECT * FROM averages"
TOP_PASSERS = _ALL_SEASONS + _AVERAGES + "SELECT * FROM top"
SEASON_TREND = (
    _ALL_SEASONS
    + _AVERAGES
    + """SELECT season, QB, Team, epa_per_play AS value, attempts, touchdowns, success_rate
FROM summary WHERE QB IN (SELECT QB FROM top)"""
)

PASSER_CONTEXT = (
    _ALL_SEASONS
    + """SELECT season, QB, Team, reg_record AS record FROM summary
QUALIFY row_number() OVER (PARTITION BY season, QB ORDER BY Team) = 1"""
)

# --- weekly views ----------------------------------------------------------------

_WEEKLY = (
    "WITH "
    + _DROPBACKS
    + """,
weekly AS (
  SELECT season, passer_player_name AS QB, week, avg(epa) AS epa_per_play, avg(success) AS success_rate,
    coalesce(sum(pass_attempt), 0)::BIGINT AS attempts
  FROM dropbacks WHERE season BETWEEN 2016 AND 2025 AND season_type = 'REG' AND week BETWEEN 1 AND 18
  GROUP BY ALL
)
"""
)

WEEKLY_STATS = _WEEKLY + "SELECT * FROM weekly"
LOW_SAMPLE_WEEKS = (
    _WEEKLY
    + """SELECT season, QB, string_agg(CAST(week AS VARCHAR), ', ' ORDER BY week) AS weeks, count(*) AS n_weeks
FROM weekly WHERE attempts < 10 GROUP BY ALL"""
)

WEEKLY_ROLLING_EPA = (
    "WITH "
    + _DROPBACKS
    + _RECORDS
    + """, starts AS (
  SELECT s.season, s.week, s.season_type, s.posteam AS Team, s.QB, count(d.epa) AS dropbacks, sum(d.epa) AS total
  FROM game_starters s LEFT JOIN dropbacks d ON d.passer_player_name = s.QB AND d.posteam = s.posteam
    AND d.season = s.season AND d.week = s.week AND d.season_type = s.season_type
  GROUP BY ALL
)
SELECT season, week, season_type, Team, QB, dropbacks, total / dropbacks AS epa_per_play, count(*) OVER recent AS games,
  sum(total) OVER recent / sum(dropbacks) OVER recent AS rolling_epa
FROM starts
WINDOW recent AS (PARTITION BY QB ORDER BY season, week, season_type, Team ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""
)

_WEEKLY_CTE = """, weekly AS (
  SELECT season, passer_player_name AS QB, week, avg(epa) AS epa_per_play, avg(success) AS success_rate,
    coalesce(sum(pass_attempt), 0)::BIGINT AS attempts
  FROM dropbacks WHERE season BETWEEN 2016 AND 2025 AND season_type = 'REG' AND week BETWEEN 1 AND 18
  GROUP BY ALL
)
"""

WEEKLY_BREAKDOWN = (
    _ALL_SEASONS
    + _WEEKLY_CTE
    + _AVERAGES
    + """, pick AS (SELECT (SELECT QB FROM top WHERE rank = 1) AS QB, (SELECT max(season) FROM summary) AS season)
SELECT w.season, w.QB, w.week, w.epa_per_play, w.success_rate, w.attempts, w.attempts < 10 AS low_sample
FROM weekly w JOIN pick p ON w.QB = p.QB AND w.season = p.season"""
)

# --- names versus identities -----------------------------------------------------

PASSER_SUMMARY_BY_ID = (
    "WITH "
    + _DROPBACKS
    + """
SELECT season, passer_player_id AS player_id, posteam AS Team, coalesce(sum(pass_attempt), 0)::BIGINT AS attempts,
  count(*) AS dropbacks, avg(epa) AS epa_per_play, avg(success) AS success_rate, avg(cpoe) AS cpoe,
  list_sort(list_distinct(list(passer_player_name))) AS names
FROM dropbacks
WHERE season BETWEEN 2016 AND 2025 AND season_type = 'REG' AND week BETWEEN 1 AND 18
  AND passer_player_id IS NOT NULL AND posteam IS NOT NULL
GROUP BY ALL HAVING coalesce(sum(pass_attempt), 0) >= 150"""
)

SHARED_PASSER_NAMES = (
    "WITH "
    + _DROPBACKS
    + """
SELECT season, passer_player_name AS QB, count(DISTINCT passer_player_id) AS n_ids,
  list_sort(list_distinct(list(passer_player_id) FILTER (WHERE passer_player_id IS NOT NULL))) AS player_ids,
  count(*) AS dropbacks
FROM dropbacks GROUP BY ALL HAVING count(DISTINCT passer_player_id) >= 2"""
)

TRADED_PASSERS = (
    "WITH "
    + _DROPBACKS
    + """
SELECT season, passer_player_name AS QB, list_sort(list_distinct(list(posteam))) AS teams,
  count(DISTINCT posteam) AS n_teams, count(*) AS dropbacks
FROM dropbacks WHERE posteam IS NOT NULL GROUP BY ALL HAVING count(DISTINCT posteam) >= 2"""
)

# --- league profiles and box scores ------------------------------------------------

PRESSURE_BY_SEASON = (
    "WITH "
    + _DROPBACKS
    + """
SELECT season, season_type, count(*) AS dropbacks, avg(pressured::DOUBLE) AS pressure_rate,
  avg(epa) FILTER (WHERE NOT pressured) AS epa_clean, avg(epa) FILTER (WHERE pressured) AS epa_pressure,
  avg(epa) FILTER (WHERE NOT pressured) - avg(epa) FILTER (WHERE pressured) AS pressure_drop
FROM dropbacks GROUP BY ALL"""
)

WEEKLY_LEAGUE_AVERAGE = (
    "WITH "
    + _DROPBACKS
    + """
SELECT season, season_type, week, count(*) AS dropbacks, count(DISTINCT passer_player_name) AS passers,
  avg(epa) AS epa_per_play, avg(success) AS success_rate
FROM dropbacks GROUP BY ALL"""
)

PASSER_GAME_LOG = (
    "WITH "
    + _DROPBACKS
    + """
SELECT game_id, passer_player_name AS QB, posteam, min(season) AS season, min(week) AS week,
  coalesce(sum(pass_attempt), 0)::BIGINT AS attempts, count(*) AS dropbacks, sum(epa) AS epa_total,
  avg(epa) AS epa_per_play, avg(success) AS success_rate, avg(complete_pass) AS completion_pct,
  coalesce(sum(touchdown), 0)::BIGINT AS touchdowns, coalesce(sum(interception), 0)::BIGINT AS interceptions,
  coalesce(sum(sack), 0)::BIGINT AS sacks
FROM dropbacks GROUP BY ALL"""
)

# --- the raw feed ----------------------------------------------------------------------

PLAYS_QUALITY_REPORT = """
WITH total AS (SELECT count(*) AS n FROM plays),
copies AS (
  SELECT count(*) - 1 AS extra FROM plays
  GROUP BY game_id, play_id, play_seq, ingested_at, season, week, season_type, qtr, posteam, defteam, play_type,
    passer_player_name, passer_player_id, pass_attempt, qb_scramble, sack, complete_pass, interception, touchdown,
    epa, cpoe, air_yards, yards_after_catch, was_pressure, time_to_throw, "desc"
),
per_play AS (SELECT count(DISTINCT ingested_at) AS times FROM plays GROUP BY game_id, play_id),
firsts AS (SELECT game_id, min(ingested_at) AS first_at FROM plays GROUP BY game_id),
counts AS (
  SELECT 'repeated_delivery' AS rule, (SELECT coalesce(sum(extra), 0) FROM copies) AS rows
  UNION ALL SELECT 'corrected_play', (SELECT count(*) FROM per_play WHERE times > 1)
  UNION ALL SELECT 'named_without_id', count(*) FILTER (WHERE passer_player_name IS NOT NULL AND passer_player_id IS NULL) FROM plays
  UNION ALL SELECT 'name_untrimmed', count(*) FILTER (WHERE regexp_matches(passer_player_name, '^\\s|\\s$')) FROM plays
  UNION ALL SELECT 'dropback_without_epa', count(*) FILTER (WHERE (pass_attempt = 1 OR qb_scramble = 1) AND epa IS NULL) FROM plays
  UNION ALL SELECT 'dropback_without_team', count(*) FILTER (WHERE (pass_attempt = 1 OR qb_scramble = 1) AND posteam IS NULL) FROM plays
  UNION ALL SELECT 'late_delivery', count(*) FROM plays p JOIN firsts f USING (game_id)
    WHERE epoch_us(p.ingested_at) - epoch_us(f.first_at) > 86400000000
)
SELECT rule, rows::BIGINT AS rows, rows / (SELECT n FROM total)::DOUBLE AS share FROM counts"""

LATE_PLAY_AUDIT = """
WITH firsts AS (SELECT game_id, min(ingested_at) AS first_at FROM plays GROUP BY game_id),
per_play AS (SELECT game_id, play_id, count(DISTINCT ingested_at) AS times FROM plays GROUP BY ALL)
SELECT p.game_id, count(*) AS deliveries, count(DISTINCT p.play_id) AS plays,
  min(p.ingested_at) AS first_ingested_at, max(p.ingested_at) AS last_ingested_at,
  count(*) FILTER (WHERE epoch_us(p.ingested_at) - epoch_us(f.first_at) > 86400000000) AS late_rows,
  (SELECT count(*) FROM per_play q WHERE q.game_id = p.game_id AND q.times > 1) AS corrected_plays,
  CAST(floor((epoch_us(max(p.ingested_at)) - epoch_us(min(p.ingested_at))) / 1000000) AS BIGINT) AS max_delay_seconds
FROM plays p JOIN firsts f USING (game_id) GROUP BY p.game_id"""

QUARANTINE_BAD_PLAYS = """
SELECT game_id, play_id, ingested_at,
  CASE WHEN season NOT BETWEEN 2016 AND 2025 THEN 'season'
       WHEN week NOT BETWEEN 1 AND 22 THEN 'week'
       WHEN season_type IS NULL OR season_type NOT IN ('REG', 'POST') THEN 'season_type'
       ELSE 'flag' END AS reason
FROM plays
WHERE season NOT BETWEEN 2016 AND 2025 OR week NOT BETWEEN 1 AND 22
  OR season_type IS NULL OR season_type NOT IN ('REG', 'POST')
  OR pass_attempt NOT IN (0, 1) OR qb_scramble NOT IN (0, 1) OR sack NOT IN (0, 1)
  OR complete_pass NOT IN (0, 1) OR interception NOT IN (0, 1) OR touchdown NOT IN (0, 1)"""

INGEST_PLAYS = """
SELECT game_id, play_id, play_seq, ingested_at, season, week, season_type, qtr, posteam, defteam, play_type,
  passer_player_name, passer_player_id, pass_attempt, qb_scramble, sack, complete_pass, interception, touchdown,
  CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa, CASE WHEN isnan(cpoe) THEN NULL ELSE cpoe END AS cpoe,
  CASE WHEN isnan(air_yards) THEN NULL ELSE air_yards END AS air_yards,
  CASE WHEN isnan(yards_after_catch) THEN NULL ELSE yards_after_catch END AS yards_after_catch,
  was_pressure, CASE WHEN isnan(time_to_throw) THEN NULL ELSE time_to_throw END AS time_to_throw, "desc"
FROM plays"""

MERGE_PLAY_CORRECTIONS = CURRENT_PLAYS

EXPORT_REPORT_CSV = _ALL_SEASONS + f"SELECT {_REPORT_COLUMNS} FROM summary"

REFRESH_SEASON_SUMMARIES = (
    "SELECT 'regular' AS game_type, * FROM ("
    + PASSER_SUMMARY_ALL_SEASONS
    + ") r UNION ALL SELECT 'postseason' AS game_type, * FROM ("
    + PASSER_SUMMARY_POSTSEASON
    + ") p"
)

DEFENSE_PASS_PROFILE = (
    "WITH "
    + _CURRENT
    + """
SELECT season, season_type, defteam, count(*) AS dropbacks, avg(epa) AS epa_allowed_per_play,
  avg(CASE WHEN epa > 0 THEN 1.0 ELSE 0.0 END) AS success_allowed,
  avg(coalesce(was_pressure, false)::DOUBLE) AS pressure_rate,
  coalesce(sum(sack), 0)::BIGINT AS sacks, coalesce(sum(interception), 0)::BIGINT AS interceptions,
  coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
FROM current_plays
WHERE (pass_attempt = 1 OR qb_scramble = 1) AND passer_player_name IS NOT NULL AND epa IS NOT NULL
  AND defteam IS NOT NULL
GROUP BY ALL"""
)

PASSER_DEPTH_PROFILE = (
    "WITH "
    + _DROPBACKS
    + """,
bands AS (
  SELECT season, passer_player_name AS QB,
    CASE WHEN air_yards < 0 THEN 'behind_line' WHEN air_yards < 10 THEN 'short'
         WHEN air_yards < 20 THEN 'intermediate' ELSE 'deep' END AS depth,
    count(*) AS passes, coalesce(sum(complete_pass), 0)::BIGINT AS completions,
    avg(complete_pass) AS completion_pct, avg(epa) AS epa_per_play, avg(cpoe) AS cpoe
  FROM dropbacks WHERE air_yards IS NOT NULL GROUP BY ALL
)
SELECT *, passes / sum(passes) OVER (PARTITION BY season, QB) AS share FROM bands"""
)

PASSER_PERCENTILES = (
    _ALL_SEASONS
    + """SELECT season, QB, Team, epa_per_play, cpoe, success_rate,
  CASE WHEN epa_per_play IS NOT NULL THEN percent_rank() OVER (
    PARTITION BY season, epa_per_play IS NOT NULL ORDER BY epa_per_play) END AS epa_per_play_pct,
  CASE WHEN cpoe IS NOT NULL THEN percent_rank() OVER (
    PARTITION BY season, cpoe IS NOT NULL ORDER BY cpoe) END AS cpoe_pct,
  CASE WHEN success_rate IS NOT NULL THEN percent_rank() OVER (
    PARTITION BY season, success_rate IS NOT NULL ORDER BY success_rate) END AS success_rate_pct
FROM summary"""
)

_REGULAR = "season_type = 'REG' AND week BETWEEN 1 AND 18 AND season BETWEEN 2016 AND 2025"

SITUATIONAL_EFFICIENCY = (
    "WITH "
    + _DROPBACKS
    + f""",
context AS (SELECT DISTINCT game_id, play_id, down, yardline_100, wp FROM play_context),
placed AS (
  SELECT d.season, d.passer_player_name AS QB, d.posteam AS Team, d.epa, d.success, c.down, c.yardline_100,
    CASE WHEN c.wp IS NULL THEN 'unknown' WHEN c.wp BETWEEN 0.1 AND 0.9 THEN 'competitive' ELSE 'garbage' END AS kind
  FROM dropbacks d LEFT JOIN context c USING (game_id, play_id) WHERE d.posteam IS NOT NULL AND {_REGULAR}
),
marked AS (
  SELECT *, kind AS situation FROM placed
  UNION ALL SELECT *, 'early_down' FROM placed WHERE kind = 'competitive' AND down IN (1, 2)
  UNION ALL SELECT *, 'late_down' FROM placed WHERE kind = 'competitive' AND down IN (3, 4)
  UNION ALL SELECT *, 'red_zone' FROM placed WHERE kind = 'competitive' AND yardline_100 <= 20
),
whole AS (SELECT season, QB, Team, count(*) AS n FROM placed GROUP BY ALL)
SELECT m.season, m.QB, m.Team, situation, count(*) AS dropbacks, count(*) / any_value(w.n) AS share,
  avg(epa) AS epa_per_play, avg(success) AS success_rate
FROM marked m JOIN whole w USING (season, QB, Team) GROUP BY m.season, m.QB, m.Team, situation"""
)

METRIC_STABILITY = (
    "WITH "
    + _DROPBACKS
    + f""",
seasons AS (
  SELECT season, passer_player_id AS id, avg(epa) AS epa_per_play, avg(success) AS success_rate, avg(cpoe) AS cpoe,
    avg(complete_pass) AS completion_pct
  FROM dropbacks WHERE passer_player_id IS NOT NULL AND {_REGULAR} GROUP BY ALL HAVING sum(pass_attempt) >= 150
),
long AS (UNPIVOT seasons ON epa_per_play, success_rate, cpoe, completion_pct INTO NAME metric VALUE v),
pairs AS (SELECT a.metric, a.v AS x, b.v AS y FROM long a JOIN long b ON a.id = b.id AND a.metric = b.metric AND b.season = a.season + 1)
SELECT m.metric, count(x) AS pairs,
  CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM (VALUES ('epa_per_play'), ('success_rate'), ('cpoe'), ('completion_pct')) m(metric) LEFT JOIN pairs USING (metric)
GROUP BY m.metric"""
)

_PROFILE = ("epa_per_play", "success_rate", "cpoe", "completion_pct", "air_yards")

SIMILAR_PASSER_SEASONS = (
    _ALL_SEASONS
    + f""", known AS (SELECT * FROM summary WHERE {" AND ".join(f"{m} IS NOT NULL" for m in _PROFILE)}),
spread AS (SELECT {", ".join(f"CASE WHEN min({m}) < max({m}) THEN stddev_pop({m}) END AS {m}" for m in _PROFILE)} FROM known),
pairs AS (
  SELECT a.season, a.QB, a.Team, b.season AS similar_season, b.QB AS similar_QB, b.Team AS similar_Team,
    round(sqrt({" + ".join(f"coalesce(pow((a.{m} - b.{m}) / s.{m}, 2), 0)" for m in _PROFILE)}), 6) AS distance
  FROM known a JOIN known b ON a.QB <> b.QB CROSS JOIN spread s
)
SELECT season, QB, Team, CAST(row_number() OVER (
    PARTITION BY season, QB, Team ORDER BY distance, similar_season, similar_QB, similar_Team) AS INTEGER) AS rank,
  similar_season, similar_QB, similar_Team, distance
FROM pairs QUALIFY rank <= 5"""
)

PASSER_WIN_PROBABILITY_ADDED = (
    "WITH "
    + _CURRENT
    + """,
context AS (SELECT DISTINCT game_id, play_id, wp FROM play_context WHERE wp IS NOT NULL),
placed AS (
  SELECT p.*, c.wp, lead(c.wp) OVER game AS next_wp, lead(p.posteam) OVER game AS next_team
  FROM current_plays p JOIN context c USING (game_id, play_id) WHERE p.posteam IS NOT NULL
  WINDOW game AS (PARTITION BY game_id ORDER BY play_seq)
),
results AS (
  SELECT game_id, home_team AS team, home_score - away_score AS lead FROM schedules
  UNION ALL SELECT game_id, away_team, away_score - home_score FROM schedules
),
valued AS (
  SELECT p.*, CASE WHEN next_team IS NULL THEN (sign(r.lead) + 1) / 2.0
    WHEN next_team = posteam THEN next_wp ELSE 1 - next_wp END - wp AS wpa
  FROM placed p LEFT JOIN results r ON r.game_id = p.game_id AND r.team = p.posteam
)
SELECT season, season_type, passer_player_name AS QB, posteam AS Team, count(*) AS dropbacks,
  sum(wpa) AS wpa_total, avg(wpa) AS wpa_per_play
FROM valued
WHERE (pass_attempt = 1 OR qb_scramble = 1) AND passer_player_name IS NOT NULL AND epa IS NOT NULL AND wpa IS NOT NULL
GROUP BY ALL"""
)

RESOLVE_PASSER_IDS = (
    "WITH "
    + _CURRENT
    + """,
named AS (SELECT *, trim(passer_player_name) AS name FROM current_plays WHERE passer_player_name IS NOT NULL),
in_game AS (
  SELECT game_id, posteam, name, min(passer_player_id) AS id, count(DISTINCT passer_player_id) AS n
  FROM named WHERE passer_player_id IS NOT NULL GROUP BY ALL
),
listed AS (
  SELECT season, week, team, left(full_name, 1) || '.' || regexp_replace(substr(full_name, instr(full_name, ' ') + 1), ' Jr\\.$', '') AS name,
    min(player_id) AS id, count(DISTINCT player_id) AS n
  FROM rosters WHERE player_id IS NOT NULL GROUP BY ALL
)
SELECT p.game_id, p.play_id, p.passer_player_name AS QB,
  CASE WHEN g.n = 1 THEN g.id WHEN g.n IS NULL AND l.n = 1 THEN l.id END AS player_id,
  CASE WHEN g.n = 1 THEN 'game' WHEN g.n IS NULL AND l.n = 1 THEN 'roster' ELSE 'unresolved' END AS source
FROM named p
LEFT JOIN in_game g ON g.game_id = p.game_id AND g.posteam = p.posteam AND g.name = p.name
LEFT JOIN listed l ON l.season = p.season AND l.week = p.week AND l.team = p.posteam AND l.name = p.name
WHERE p.passer_player_id IS NULL"""
)

RESTATED_PASSER_GAMES = """
WITH timed AS (
  SELECT *, ingested_at <= min(ingested_at) OVER (PARTITION BY game_id) + INTERVAL 24 HOURS AS in_time FROM plays
),
final AS (SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1),
published AS (
  SELECT * FROM timed WHERE in_time QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at DESC) = 1
),
late AS (SELECT game_id, play_id FROM final WHERE NOT in_time),
both_versions AS (SELECT *, 'final' AS version FROM final UNION ALL SELECT *, 'published' FROM published)
SELECT game_id, passer_player_name AS QB, posteam, count(DISTINCT l.play_id) AS revised_plays,
  count(*) FILTER (WHERE version = 'published') AS published_dropbacks, count(*) FILTER (WHERE version = 'final') AS final_dropbacks,
  sum(epa) FILTER (WHERE version = 'published') AS published_epa, sum(epa) FILTER (WHERE version = 'final') AS final_epa
FROM both_versions v LEFT JOIN late l USING (game_id, play_id)
WHERE (pass_attempt = 1 OR qb_scramble = 1) AND passer_player_name IS NOT NULL AND epa IS NOT NULL
GROUP BY ALL HAVING count(l.play_id) > 0"""


def _selection(name: str, ctes: str, metric: str, record: str, several: bool) -> str:
    season = " || '  ' || season" if several else ""
    return f"""SELECT * FROM ({ctes} SELECT '{name}' AS selection, row_number() OVER (ORDER BY {metric} DESC NULLS LAST, season, QB, Team) AS rank,
  season, QB, Team, QB || '  ·  ' || Team || '  (' || {record} || ')'{season} AS label, '{metric}' AS metric, {metric} AS value,
  (SELECT {_MEAN2.format(c=metric)} FROM summary) AS league_average, attempts, {record} AS record FROM summary)"""


SAVED_SELECTIONS = " UNION ALL ".join(
    [
        _selection("recent", _summary_ctes("season BETWEEN 2023 AND 2025 AND season_type = 'REG' AND week BETWEEN 1 AND 18", 150), "epa_per_play", "reg_record", True),
        _selection("playoffs", _POSTSEASON, "success_rate", "post_record", True),
        _selection("late_2025", _summary_ctes("season = 2025 AND season_type = 'REG' AND week BETWEEN 10 AND 18", 50), "cpoe", "reg_record", False),
        _selection("all_games", _ALL_GAMES, "completion_pct", "post_record", True),
    ]
)

RECONCILE_GAMES = (
    "WITH "
    + _CURRENT
    + """,
counted AS (SELECT game_id, count(*) AS plays FROM current_plays GROUP BY ALL),
started AS (SELECT DISTINCT game_id, posteam FROM current_plays WHERE pass_attempt = 1 AND passer_player_name IS NOT NULL),
games AS (
  SELECT *, home_score IS NOT NULL AND away_score IS NOT NULL AS result,
    CASE WHEN game_type = 'REG' THEN 'REG' ELSE 'POST' END AS season_type FROM schedules
),
placed AS (SELECT g.*, p.season AS play_season, p.week AS play_week, p.season_type AS play_type, p.posteam FROM games g JOIN current_plays p USING (game_id)),
found AS (
  SELECT game_id, 'no_plays' AS problem FROM games WHERE result AND game_id NOT IN (SELECT game_id FROM counted)
  UNION ALL SELECT game_id, 'no_schedule' FROM counted WHERE game_id NOT IN (SELECT game_id FROM games)
  UNION SELECT game_id, 'no_result' FROM placed WHERE NOT result
  UNION SELECT game_id, 'week_differs' FROM placed WHERE play_season <> season OR play_week <> week
  UNION SELECT game_id, 'type_differs' FROM placed WHERE play_type <> season_type
  UNION SELECT game_id, 'team_unknown' FROM placed WHERE posteam NOT IN (home_team, away_team)
  UNION SELECT game_id, 'no_starter' FROM placed g
    WHERE NOT EXISTS (FROM started s WHERE s.game_id = g.game_id AND s.posteam = g.home_team)
      OR NOT EXISTS (FROM started s WHERE s.game_id = g.game_id AND s.posteam = g.away_team)
)
SELECT game_id, problem, coalesce(plays, 0) AS plays FROM found LEFT JOIN counted USING (game_id)"""
)

COMEBACK_WINS = (
    _WITH_RECORDS.rstrip()
    + """,
behind AS (
  SELECT r.game_id, r.posteam, max(abs(c.score_differential)) AS points
  FROM starter_results r JOIN current_plays p ON p.game_id = r.game_id AND p.qtr >= 4
  JOIN (SELECT DISTINCT game_id, play_id, score_differential FROM play_context) c ON c.game_id = p.game_id AND c.play_id = p.play_id
  WHERE CASE WHEN p.posteam = r.posteam THEN c.score_differential < 0 ELSE p.posteam IS NOT NULL AND c.score_differential > 0 END
  GROUP BY ALL
)
SELECT season, season_type, QB, count(*) AS starts, sum(w)::BIGINT AS wins, count(points) AS behind_late,
  count(points) FILTER (WHERE w = 1) AS comebacks, max(points) FILTER (WHERE w = 1) AS biggest_comeback
FROM starter_results LEFT JOIN behind USING (game_id, posteam) GROUP BY ALL"""
)

PASSER_TARGETS = (
    "WITH "
    + _CURRENT
    + """,
described AS (
  SELECT *, regexp_extract(' ' || "desc", ' pass( incomplete)? (short|deep) (left|middle|right) (to|intended for) ([^ ]+)', 5) AS word
  FROM current_plays
  WHERE (pass_attempt = 1 OR qb_scramble = 1) AND passer_player_name IS NOT NULL AND epa IS NOT NULL AND posteam IS NOT NULL
),
named AS (SELECT *, regexp_replace(regexp_replace(word, '^[0-9]+-', ''), '[.]$', '') AS target FROM described WHERE word <> '')
SELECT season, passer_player_name AS QB, posteam AS Team, target, count(*) AS targets,
  count(*) / sum(count(*)) OVER (PARTITION BY season, passer_player_name, posteam) AS target_share,
  coalesce(sum(complete_pass), 0)::BIGINT AS completions, coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
  coalesce(sum(interception), 0)::BIGINT AS interceptions, avg(epa) AS epa_per_target
FROM named GROUP BY season, passer_player_name, posteam, target"""
)


def _published(view: str, query: str, value: str) -> str:
    team, week = ("NULL", "week") if view == "weekly" else ("Team", "NULL")
    return f"SELECT '{view}' AS view, season, QB, {team}::VARCHAR AS Team, {week}::INTEGER AS week, {value} AS value FROM ({query})"


PUBLISH_DASHBOARD = " UNION ALL ".join(
    [
        _published("epa_rank", EPA_RANKING, "epa_per_play"),
        _published("accuracy", ACCURACY_POINTS, "cpoe"),
        _published("trend", SEASON_TREND, "value"),
        _published("weekly", WEEKLY_STATS, "epa_per_play"),
        _published("success_rank", SUCCESS_RANKING, "success_rate"),
        _published("data", REPORT_TABLE, "epa_per_play"),
    ]
)
