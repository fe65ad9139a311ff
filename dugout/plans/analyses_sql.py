"""Expected-result SQL (DuckDB dialect) for the panel analyses.

Each constant is a complete statement over the input tables (registered as
views under their own names) that states what the matching analysis returns.
They build on the panel CTE chain of ``features_sql`` and are compared with
the Spark jobs in the tests.
"""

from __future__ import annotations

from dugout.plans.features_sql import with_panel

_PANEL_NAMES = """
named AS (
  SELECT p.*, t.teamName AS rosterTeamName
  FROM panel p LEFT JOIN teams t ON t.id = p.rosterTeamId),
wide_team AS (
  SELECT p.*, t.gameType, t.oppId, t.numGamesTeam, t.winsTeam, t.runsScoredTeam
  FROM panel p LEFT JOIN tds t ON t.date = p.date AND t.teamId = p.gameTeamId),
wide_day AS (
  SELECT p.*, d.runsScored, d.homeRuns, d.rbi, d.strikeOuts, d.runsPitching,
    d.pitchingGameScore, t.runsScoredTeam
  FROM panel p
  LEFT JOIN pds d ON d.date = p.date AND d.playerId = p.playerId
  LEFT JOIN tds t ON t.date = p.date AND t.teamId = p.gameTeamId)
"""


def _with_names(select_sql: str) -> str:
    return with_panel(f"""SELECT * FROM (WITH {_PANEL_NAMES.strip()}
{select_sql}) AS result""")


def _pearson(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 "
            f"AND regr_syy({a}, {b}) > 0 THEN regr_sxy({a}, {b}) / "
            f"sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END")


DAILY_TARGET_MEANS_SQL = with_panel(
    "SELECT date, avg(target1) AS target1, avg(target2) AS target2, avg(target3) AS target3, "
    "avg(target4) AS target4, avg(targetAvg) AS targetAvg FROM panel GROUP BY date")

MONTHLY_SEASONALITY_SQL = with_panel(
    "SELECT month, avg(target1) AS target1, avg(target2) AS target2, avg(target3) AS target3, "
    "avg(target4) AS target4 FROM panel WHERE month IS NOT NULL GROUP BY month")

_SERIES = ("target1", "target2", "target3", "target4", "targetAvg")

TARGET_CORRELATION_MATRIX_SQL = with_panel(
    "SELECT * FROM (WITH daily AS (SELECT date, avg(target1) AS target1, avg(target2) AS target2, "
    "avg(target3) AS target3, avg(target4) AS target4, avg(targetAvg) AS targetAvg "
    "FROM panel GROUP BY date)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS a, '{b}' AS b, "
        + (f"CASE WHEN ({_pearson(a, b)}) IS NOT NULL THEN 1.0 END" if a == b else _pearson(a, b))
        + " AS r FROM daily"
        for a in _SERIES for b in _SERIES) + ") AS m")

PLAYER_TARGET_MEANS_SQL = with_panel(
    "SELECT playerId, avg(target1) AS target1, avg(target2) AS target2, avg(target3) AS target3, "
    "avg(target4) AS target4 FROM panel GROUP BY playerId")

GAMEDAY_EFFECT_SQL = with_panel(
    "SELECT gameday, avg(targetAvg) AS avg_target, count(*) AS rows FROM panel GROUP BY gameday")

ENGAGEMENT_DECAY_SQL = with_panel(
    "SELECT daysSinceLastGame, avg(targetAvg) AS avg_target, count(DISTINCT playerId) AS players "
    "FROM panel GROUP BY daysSinceLastGame")

REST_DAY_COUNTS_SQL = with_panel(
    "SELECT daysSinceLastGame, count(*) AS rows FROM panel WHERE daysSinceLastGame <= 10 "
    "GROUP BY daysSinceLastGame")

TOP_INACTIVE_PLAYERS_SQL = with_panel("""
SELECT CAST(row_number() OVER (ORDER BY avg_target DESC NULLS LAST, playerName) AS INTEGER) AS rank,
  playerName, avg_target
FROM (SELECT pl.playerName, avg(p.targetAvg) AS avg_target
      FROM panel p JOIN players pl ON pl.playerId = p.playerId
      WHERE p.daysSinceLastGame >= 1000 AND pl.playerName IS NOT NULL
      GROUP BY pl.playerName)
ORDER BY avg_target DESC NULLS LAST, playerName LIMIT 10""")

TEAMS_PER_YEAR_SQL = _with_names(
    "SELECT year, count(DISTINCT rosterTeamName) AS teams FROM named GROUP BY year")

_PLAYER_RANK = """
ranked AS (
  SELECT playerId, avg_target,
    CAST(row_number() OVER (ORDER BY avg_target DESC, playerId) AS INTEGER) AS rank
  FROM (SELECT playerId, avg(targetAvg) AS avg_target FROM panel GROUP BY playerId)
  WHERE avg_target IS NOT NULL)"""

TOP_PLAYERS_SQL = with_panel(f"""
SELECT * FROM (WITH {_PLAYER_RANK.strip()}
SELECT r.rank, r.playerId, r.avg_target, pl.playerName, pl.primaryPositionName
FROM ranked r JOIN players pl ON pl.playerId = r.playerId WHERE r.rank <= 100) AS t""")

TOP_PLAYERS_POSITION_SHARE_SQL = with_panel(f"""
SELECT * FROM (WITH {_PLAYER_RANK.strip()},
top AS (SELECT r.avg_target, pl.primaryPositionName FROM ranked r
        JOIN players pl ON pl.playerId = r.playerId WHERE r.rank <= 100)
SELECT primaryPositionName, count(*) AS players,
  sum(avg_target) / (SELECT sum(avg_target) FROM top) AS share
FROM top GROUP BY primaryPositionName) AS t""")

TOP_PLAYERS_MONTHLY_SQL = with_panel(f"""
SELECT * FROM (WITH {_PLAYER_RANK.strip()}
SELECT p.playerId, p.year, p.month, CAST(p.year AS VARCHAR) || '_' || CAST(p.month AS VARCHAR)
    AS year_month, avg(p.targetAvg) AS avg_target, pl.playerName, pl.primaryPositionName
FROM panel p JOIN ranked r ON r.playerId = p.playerId AND r.rank <= 3
JOIN players pl ON pl.playerId = p.playerId
GROUP BY p.playerId, p.year, p.month, pl.playerName, pl.primaryPositionName) AS t""")

POSITION_SUMMARY_SQL = with_panel("""
SELECT pl.primaryPositionName, avg(p.targetAvg) AS avg_target,
  count(DISTINCT p.playerId) AS players
FROM panel p JOIN players pl ON pl.playerId = p.playerId
WHERE pl.primaryPositionName IS NOT NULL GROUP BY pl.primaryPositionName""")

DEMOGRAPHIC_PROFILES_SQL = with_panel("""
SELECT dimension, value, avg(targetAvg) AS avg_target, count(*) AS rows FROM (
  SELECT p.targetAvg, d.dimension, d.value
  FROM panel p JOIN players pl ON pl.playerId = p.playerId,
  LATERAL (VALUES
    ('yearsSinceDebut', CAST(CASE WHEN TRY_CAST(pl.mlbDebutDate AS DATE) IS NULL THEN -1
       ELSE CAST(trunc(date_diff('day', TRY_CAST(pl.mlbDebutDate AS DATE), p.date) / 365.0)
            AS INTEGER) END AS VARCHAR)),
    ('age', CAST(CAST(trunc(date_diff('day', TRY_CAST(pl.DOB AS DATE), p.date) / 365.0)
       AS INTEGER) AS VARCHAR)),
    ('birthCountry', pl.birthCountry),
    ('weight', CAST(pl.weight AS VARCHAR))) AS d(dimension, value))
WHERE value IS NOT NULL GROUP BY dimension, value""")

TEAM_SEASON_SUMMARY_SQL = with_panel("""
SELECT rosterTeamName, year, avg(targetAvg) AS avg_target,
  CAST(COALESCE(sum(winsTeam), 0) AS BIGINT) AS winsTeam,
  CAST(COALESCE(sum(numGamesTeam), 0) AS BIGINT) AS numGamesTeam,
  CASE WHEN COALESCE(sum(numGamesTeam), 0) = 0 THEN NULL
       ELSE CAST(COALESCE(sum(winsTeam), 0) AS DOUBLE) / sum(numGamesTeam) END AS pct_wins,
  rosterTeamName || '_' || CAST(year AS VARCHAR) AS team_year
FROM (SELECT p.*, t.teamName AS rosterTeamName, d.winsTeam, d.numGamesTeam
      FROM panel p LEFT JOIN teams t ON t.id = p.rosterTeamId
      LEFT JOIN tds d ON d.date = p.date AND d.teamId = p.gameTeamId)
WHERE rosterTeamName IS NOT NULL AND year IS NOT NULL GROUP BY rosterTeamName, year""")

_TEAM_MONTHLY = """
monthly AS (
  SELECT t.teamName AS rosterTeamName, p.year, p.month, avg(p.targetAvg) AS avg_target
  FROM panel p JOIN teams t ON t.id = p.rosterTeamId
  WHERE t.teamName IS NOT NULL AND p.year IS NOT NULL AND p.month IS NOT NULL
  GROUP BY t.teamName, p.year, p.month)"""

TEAM_MONTHLY_MEANS_SQL = with_panel(f"""
SELECT * FROM (WITH {_TEAM_MONTHLY.strip()}
SELECT rosterTeamName, year, month, avg_target,
  CAST(month AS VARCHAR) || '_' || CAST(year AS VARCHAR) AS month_yr,
  make_date(year, month, 1) AS month_start
FROM monthly) AS t""")

TEAM_MONTHLY_LEADERBOARD_SQL = with_panel(f"""
SELECT * FROM (WITH {_TEAM_MONTHLY.strip()}
SELECT year, month, rank, rosterTeamName, avg_target FROM (
  SELECT year, month, CAST(row_number() OVER (PARTITION BY year, month
      ORDER BY avg_target DESC NULLS LAST, rosterTeamName) AS INTEGER) AS rank,
    rosterTeamName, avg_target FROM monthly) WHERE rank <= 10) AS t""")

ENGAGEMENT_BY_STANDING_SQL = with_panel("""
SELECT rank_type, rank, avg(targetAvg) AS avg_target, count(*) AS rows FROM (
  SELECT p.targetAvg, 'division' AS rank_type, s.divisionRankTeam AS rank
  FROM panel p JOIN iss s ON s.date = p.date AND s.teamId = p.gameTeamId
  UNION ALL
  SELECT p.targetAvg, 'league', s.leagueRankTeam
  FROM panel p JOIN iss s ON s.date = p.date AND s.teamId = p.gameTeamId)
WHERE rank IS NOT NULL GROUP BY rank_type, rank""")

TEAM_TOP10_CONCENTRATION_SQL = with_panel("""
SELECT * FROM (WITH named AS (
  SELECT p.targetAvg, p.playerId, t.teamName AS rosterTeamName, pl.playerName
  FROM panel p JOIN teams t ON t.id = p.rosterTeamId
  LEFT JOIN players pl ON pl.playerId = p.playerId WHERE t.teamName IS NOT NULL),
m AS (SELECT rosterTeamName, playerName, avg(targetAvg) AS m FROM named
      WHERE playerName IS NOT NULL GROUP BY rosterTeamName, playerName),
r AS (SELECT *, sum(m) OVER (PARTITION BY rosterTeamName) AS team_sum,
        dense_rank() OVER (PARTITION BY rosterTeamName ORDER BY m DESC NULLS LAST) AS rk FROM m),
c AS (SELECT *, sum(m) OVER (PARTITION BY rosterTeamName ORDER BY rk, playerName
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top_score
      FROM r WHERE m IS NOT NULL AND rk <= 10),
ta AS (SELECT rosterTeamName, avg(targetAvg) AS team_avg FROM named GROUP BY rosterTeamName)
SELECT c.rosterTeamName, c.playerName, c.m, c.top_score, c.team_sum,
  c.top_score / c.team_sum AS pct_top, ta.team_avg
FROM c LEFT JOIN ta ON ta.rosterTeamName = c.rosterTeamName WHERE c.rk = 10) AS t""")

ENGAGEMENT_BY_GAME_TYPE_SQL = _with_names(
    "SELECT gameType, avg(targetAvg) AS avg_target, count(*) AS rows FROM wide_team "
    "WHERE gameType IS NOT NULL GROUP BY gameType")

ENGAGEMENT_BY_SEASON_PHASE_SQL = with_panel(
    "SELECT seasonPart, avg(targetAvg) AS avg_target, count(*) AS rows FROM panel "
    "WHERE seasonPart IS NOT NULL GROUP BY seasonPart")

ENGAGEMENT_BY_PITCHING_SCORE_SQL = _with_names(
    "SELECT pitchingGameScore, avg(targetAvg) AS avg_target, count(*) AS rows FROM wide_day "
    "WHERE pitchingGameScore IS NOT NULL GROUP BY pitchingGameScore")

ENGAGEMENT_BY_RUNS_AND_HOMERS_SQL = _with_names(
    "SELECT runsScored, homeRuns, avg(targetAvg) AS avg_target, count(target1) AS days "
    "FROM wide_day WHERE runsScored IS NOT NULL AND homeRuns IS NOT NULL "
    "GROUP BY runsScored, homeRuns")

ENGAGEMENT_BY_TEAM_RUNS_SQL = _with_names(
    "SELECT runsScoredTeam, avg(targetAvg) AS avg_target, count(target1) AS days "
    "FROM wide_team WHERE runsScoredTeam IS NOT NULL GROUP BY runsScoredTeam")

ENGAGEMENT_BY_RBI_SQL = _with_names(
    "SELECT rbi, avg(targetAvg) AS avg_target FROM wide_day WHERE rbi IS NOT NULL GROUP BY rbi")

ENGAGEMENT_BY_STRIKEOUTS_SQL = _with_names(
    "SELECT strikeOuts, avg(targetAvg) AS avg_target, count(target1) AS num_days "
    "FROM wide_day WHERE strikeOuts IS NOT NULL GROUP BY strikeOuts")

ENGAGEMENT_BY_RUNS_ALLOWED_SQL = _with_names(
    "SELECT runsPitching, avg(targetAvg) AS avg_target, count(target1) AS num_days "
    "FROM wide_day WHERE runsPitching IS NOT NULL GROUP BY runsPitching")

PLAYER_BASELINE_BLEND_SQL = with_panel(
    "SELECT playerId, "
    + ", ".join(f"0.85 * (avg({t}) + quantile_cont({t}, 0.5)) / 2 AS {t}"
                for t in ("target1", "target2", "target3", "target4"))
    + " FROM panel GROUP BY playerId")

AUTOCORRELATION_BY_LAG_SQL = with_panel(f"""
SELECT a.playerId, CAST(l.lag AS INTEGER) AS lag, {_pearson("a.targetAvg", "b.targetAvg")} AS r
FROM panel a, unnest(range(0, 31)) AS l(lag)
LEFT JOIN panel b ON b.playerId = a.playerId AND b.rn = a.rn - l.lag
GROUP BY a.playerId, l.lag""")

AUTOCORRELATION_SUMMARY_SQL = with_panel(f"""
SELECT l.lag, avg(x.r) AS mean, quantile_cont(x.r, 0.5) AS median
FROM (SELECT CAST(range AS INTEGER) AS lag FROM range(0, 31)) l
LEFT JOIN (
  SELECT a.playerId, CAST(l2.lag AS INTEGER) AS lag,
    {_pearson("a.targetAvg", "b.targetAvg")} AS r
  FROM panel a, unnest(range(0, 31)) AS l2(lag)
  LEFT JOIN panel b ON b.playerId = a.playerId AND b.rn = a.rn - l2.lag
  GROUP BY a.playerId, l2.lag) x ON x.lag = l.lag
GROUP BY l.lag""")
