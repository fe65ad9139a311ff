"""Expected-result SQL (DuckDB dialect) for the packed-dump feature tables.

These statements restate what the Spark feature tables compute, over the input
tables registered as views under their own names.  The tests run both and
compare the results; the SQL is written independently of the DataFrame code
(plain joins, GROUP BY and window functions over JSON unnested in SQL).
"""

from __future__ import annotations

from dugout import schemas

DUCK_TYPES = {"long": "BIGINT", "double": "DOUBLE", "bool": "BOOLEAN", "date": "DATE",
              "str": "VARCHAR", "int": "INTEGER"}


def _records(column: str, fields) -> str:
    """Unnest one packed JSON-array column into typed rows with dailyDataDate."""
    structure = "[{" + ",".join(f'"{name}":"VARCHAR"' for name, _ in fields) + "}]"
    typed = ",\n    ".join(
        (f"r.\"{name}\"" if kind == "str" else f"TRY_CAST(r.\"{name}\" AS {DUCK_TYPES[kind]})")
        + f" AS \"{name}\"" for name, kind in fields)
    return f"""
  SELECT TRY_CAST(try_strptime(CAST(p.date AS VARCHAR), '%Y%m%d') AS DATE) AS dailyDataDate,
    {typed}
  FROM packed p, unnest(
    CASE WHEN json_valid(p."{column}") AND json_type(p."{column}") = 'ARRAY'
         THEN from_json(p."{column}", '{structure}') END) AS u(r)"""


_PITCH_SCORE = ("40 + 2 * outs + strikeOutsPitching - 2 * baseOnBallsPitching - 2 * hitsPitching"
                " - 3 * runsPitching - 6 * homeRunsPitching")

_SUM_COLUMNS = ",\n    ".join(f"COALESCE(SUM(CAST(\"{c}\" AS DOUBLE)), 0) AS \"{c}\""
                               for c in schemas.PLAYER_DAY_SUMS)

_BOUNDS = ",\n    ".join(f"TRY_CAST({c} AS DATE) AS {c}" for c in schemas.SEASON_BOUNDS)

# The chain of common table expressions behind the engagement panel.
PANEL_CTES_SQL = f"""
packed AS (SELECT DISTINCT * FROM daily_packed),
eng AS ({_records("nextDayPlayerEngagement", schemas.ENGAGEMENT_FIELDS)}),
rost AS ({_records("rosters", schemas.ROSTER_FIELDS)}),
pbs AS ({_records("playerBoxScores", schemas.PLAYER_BOX_FIELDS)}),
games_u AS ({_records("games", schemas.GAME_FIELDS)}),
tbs_u AS ({_records("teamBoxScores", schemas.TEAM_BOX_FIELDS)}),
stand_u AS ({_records("standings", schemas.STANDINGS_FIELDS)}),
pgs AS (
  SELECT dailyDataDate AS date, gamePk, playerId, teamId AS gameTeamId, teamName AS gameTeamName,
    floor(inningsPitched) + (inningsPitched - floor(inningsPitched)) * 10.0 / 3.0
      AS inningsPitchedAsFrac,
    CAST({_PITCH_SCORE} AS DOUBLE) AS pitchingGameScore,
    CASE WHEN gamesStartedPitching = 1 AND inningsPitched >= 9 AND hitsPitching = 0
         THEN 1 ELSE 0 END AS noHitter,
    * EXCLUDE (dailyDataDate, gamePk, playerId)
  FROM pbs),
pds AS (
  SELECT date, playerId, COUNT(DISTINCT gamePk) AS numGames,
    COUNT(DISTINCT gameTeamId) AS numTeams, MIN(gameTeamId) AS gameTeamId,
    {_SUM_COLUMNS}
  FROM pgs GROUP BY date, playerId),
seas AS (SELECT seasonId, {_BOUNDS} FROM seasons),
sides AS (
  SELECT dailyDataDate AS date, gamePk, gameType, homeId AS teamId, homeName AS teamName,
    awayId AS oppId, awayName AS oppName, homeScore AS teamScore, awayScore AS oppScore,
    homeWinner AS teamWinner, awayWinner AS oppWinner, 1 AS isHomeTeam
  FROM games_u
  WHERE gameType IN ('R','F','D','L','W','C','P') AND homeScore IS NOT NULL
    AND awayScore IS NOT NULL
  UNION ALL
  SELECT dailyDataDate, gamePk, gameType, awayId, awayName, homeId, homeName, awayScore,
    homeScore, awayWinner, homeWinner, 0
  FROM games_u
  WHERE gameType IN ('R','F','D','L','W','C','P') AND homeScore IS NOT NULL
    AND awayScore IS NOT NULL),
tds AS (
  SELECT s.date, s.teamId, s.gameType, s.oppId, s.oppName,
    COUNT(DISTINCT s.gamePk) AS numGamesTeam,
    COUNT(CASE WHEN s.teamWinner THEN 1 END) AS winsTeam,
    COUNT(CASE WHEN s.oppWinner THEN 1 END) AS lossesTeam,
    CAST(SUM(s.teamScore) AS BIGINT) AS runsScoredTeam,
    CAST(SUM(s.oppScore) AS BIGINT) AS runsAllowedTeam
  FROM sides s JOIN tbs_u b
    ON b.dailyDataDate = s.date AND b.gamePk = s.gamePk AND b.teamId = s.teamId
  GROUP BY s.date, s.teamId, s.gameType, s.oppId, s.oppName),
cal AS (
  SELECT d.date, year(d.date) AS year, month(d.date) AS month,
    (s.regularSeasonStartDate <= d.date AND d.date <= s.postSeasonEndDate) AS inSeason,
    CASE WHEN d.date < s.preSeasonStartDate THEN 'Offseason'
         WHEN d.date < s.regularSeasonStartDate THEN 'Preseason'
         WHEN d.date <= s.lastDate1stHalf THEN 'Reg Season 1st Half'
         WHEN d.date < s.firstDate2ndHalf THEN 'All-Star Break'
         WHEN d.date <= s.regularSeasonEndDate THEN 'Reg Season 2nd Half'
         WHEN d.date < s.postSeasonStartDate THEN 'Between Reg and Postseason'
         WHEN d.date <= s.postSeasonEndDate THEN 'Postseason'
         ELSE 'Offseason' END AS seasonPart
  FROM (SELECT DISTINCT dailyDataDate AS date FROM eng WHERE dailyDataDate IS NOT NULL) d
  JOIN seas s ON s.seasonId = year(d.date)),
iss AS (
  SELECT st.dailyDataDate AS date, st.teamId, st.divisionRank AS divisionRankTeam,
    st.leagueRank AS leagueRankTeam, st.wildCardRank AS wildCardRankTeam, st.pct AS winPctTeam,
    CASE WHEN st.streakCode LIKE 'W%' THEN TRY_CAST(substr(st.streakCode, 2) AS DOUBLE) END
      AS winStreakTeam,
    CASE WHEN st.streakCode LIKE 'L%' THEN TRY_CAST(substr(st.streakCode, 2) AS DOUBLE) END
      AS lossStreakTeam
  FROM stand_u st JOIN cal c ON c.date = st.dailyDataDate AND c.inSeason),
p0 AS (
  SELECT e.dailyDataDate AS date, e.playerId, e.target1, e.target2, e.target3, e.target4,
    CASE WHEN (e.target1 IS NOT NULL)::INT + (e.target2 IS NOT NULL)::INT
              + (e.target3 IS NOT NULL)::INT + (e.target4 IS NOT NULL)::INT > 0
         THEN (0.0 + COALESCE(e.target1, 0) + COALESCE(e.target2, 0) + COALESCE(e.target3, 0)
               + COALESCE(e.target4, 0))
              / ((e.target1 IS NOT NULL)::INT + (e.target2 IS NOT NULL)::INT
                 + (e.target3 IS NOT NULL)::INT + (e.target4 IS NOT NULL)::INT) END AS targetAvg,
    r.teamId AS rosterTeamId, d.gameTeamId
  FROM eng e
  LEFT JOIN rost r ON r.dailyDataDate = e.dailyDataDate AND r.playerId = e.playerId
  LEFT JOIN pds d ON d.date = e.dailyDataDate AND d.playerId = e.playerId),
p1 AS (
  SELECT p0.*, row_number() OVER (PARTITION BY playerId ORDER BY date,
      rosterTeamId NULLS FIRST, target1 NULLS FIRST, target2 NULLS FIRST, target3 NULLS FIRST,
      target4 NULLS FIRST) AS rn
  FROM p0),
p2 AS (
  SELECT p1.*, MAX(CASE WHEN gameTeamId IS NOT NULL THEN rn END) OVER (
      PARTITION BY playerId ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS lastGameRn
  FROM p1),
panel AS (
  SELECT p2.date, p2.playerId, target1, target2, target3, target4, targetAvg,
    year(p2.date) AS year, month(p2.date) AS month, quarter(p2.date) AS quarter,
    c.inSeason, c.seasonPart, rosterTeamId, gameTeamId, gameTeamId IS NOT NULL AS gameday,
    CASE WHEN gameTeamId IS NOT NULL THEN 0 ELSE -1 END AS flag,
    CAST(CASE WHEN gameTeamId IS NOT NULL THEN 0 ELSE rn - COALESCE(lastGameRn, 0) END
      AS INTEGER) AS daysSinceLastGame,
    rn
  FROM p2 LEFT JOIN cal c ON c.date = p2.date)
"""


def with_panel(select_sql: str) -> str:
    """A full statement: the panel CTE chain followed by ``select_sql``."""
    return f"WITH {PANEL_CTES_SQL}\n{select_sql}"


UNPACK_ENGAGEMENT_SQL = with_panel("SELECT * FROM eng")
UNPACK_ROSTERS_SQL = with_panel(
    "SELECT dailyDataDate, playerId, teamId, statusCode, status FROM rost")
SEASON_CALENDAR_SQL = with_panel("SELECT * FROM cal")
PLAYER_GAME_STATS_SQL = with_panel(
    "SELECT date, gamePk, playerId, gameTeamId, gameTeamName, inningsPitchedAsFrac, "
    "pitchingGameScore, noHitter FROM pgs")
PLAYER_DAY_STATS_SQL = with_panel("SELECT * FROM pds")
TEAM_GAME_RESULTS_SQL = with_panel(
    "SELECT date, gamePk, gameType, teamId, teamName, oppId, oppName, teamScore, oppScore, "
    "teamWinner, oppWinner, isHomeTeam FROM sides")
TEAM_DAY_STATS_SQL = with_panel("SELECT * FROM tds")
IN_SEASON_STANDINGS_SQL = with_panel("SELECT * FROM iss")
ENGAGEMENT_PANEL_SQL = with_panel("SELECT * EXCLUDE (rn) FROM panel")
