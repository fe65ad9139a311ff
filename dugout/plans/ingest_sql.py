"""Expected-result SQL (DuckDB dialect) for the document ingestion jobs and dump unpacking.

Statements run over the input tables registered as views under their own
names.  Documents are read with JSON path operators rather than declared
schemas, an independent route to the same results as the Spark jobs.
"""

from __future__ import annotations

from dugout.plans.features_sql import with_panel

_VALID_OBJECT = "(CASE WHEN json_valid({c}) THEN json_type({c}) = 'OBJECT' ELSE false END)"


def _valid_object(column: str) -> str:
    return _VALID_OBJECT.format(c=column)


UNPACK_GAMES_SQL = with_panel(
    "SELECT dailyDataDate, gamePk, gameType, season, gameNumber, doubleHeader, isTie, "
    "detailedGameState, homeId, homeName, homeScore, homeWinner, awayId, awayName, awayScore, "
    "awayWinner FROM games_u")

UNPACK_STANDINGS_SQL = with_panel(
    "SELECT dailyDataDate, teamId, divisionId, streakCode, divisionRank, leagueRank, "
    "wildCardRank, wins, losses, pct FROM stand_u")

UNPACK_TEAM_BOX_SCORES_SQL = with_panel(
    "SELECT dailyDataDate, gamePk, teamId, home, runsScored AS runsScoredTeam, "
    "hits AS hitsTeam, plateAppearances AS plateAppearancesTeam, "
    "runsPitching AS runsPitchingTeam FROM tbs_u")

UNPACK_PLAYER_BOX_SCORES_SQL = with_panel("SELECT * FROM pbs")

TARGET_PAIRS_SQL = with_panel("""
SELECT date, pair, x, y FROM (
  WITH d AS (SELECT date, avg(target1) AS t1, avg(target2) AS t2, avg(target3) AS t3,
                    avg(target4) AS t4 FROM panel GROUP BY date)
  SELECT date, 'target1_target2' AS pair, t1 AS x, t2 AS y FROM d
  UNION ALL SELECT date, 'target1_target3', t1, t3 FROM d
  UNION ALL SELECT date, 'target1_target4', t1, t4 FROM d
  UNION ALL SELECT date, 'target2_target3', t2, t3 FROM d
  UNION ALL SELECT date, 'target2_target4', t2, t4 FROM d
  UNION ALL SELECT date, 'target3_target4', t3, t4 FROM d) AS p""")

COLUMN_PROFILE_SQL = """
WITH packed AS (SELECT DISTINCT * FROM daily_packed),
recs AS (
  SELECT r AS rec FROM packed, unnest(
    CASE WHEN json_valid(playerBoxScores) AND json_type(playerBoxScores) = 'ARRAY'
         THEN from_json(playerBoxScores, '["JSON"]') END) AS u(r)),
fields AS (SELECT k AS field, json_type(json_extract(rec, '$."' || k || '"')) AS t
           FROM recs, unnest(json_keys(rec)) AS f(k))
SELECT field, (SELECT count(*) FROM recs) AS records,
  count(CASE WHEN t <> 'NULL' THEN 1 END) AS non_null
FROM fields GROUP BY field"""

CLASSIFY_GAME_FETCHES_SQL = f"""
SELECT game_pk, request_date, fetched_at, http_status,
  CASE WHEN http_status IS NULL THEN 'exception'
       WHEN http_status <> 200 THEN 'failed'
       WHEN (CASE WHEN {_valid_object("body")}
                  THEN (body ->> '$.error') = 'Invalid Game PK.' ELSE false END) THEN 'invalid'
       ELSE 'stored' END AS outcome
FROM game_feeds"""

_USABLE_FEEDS = f"""
usable AS (
  SELECT * FROM game_feeds
  WHERE http_status = 200 AND (CASE WHEN {_valid_object("body")}
        THEN NOT list_contains(json_keys(body), 'error') ELSE false END))"""


def _lineup(name: str) -> str:
    return (f"CASE WHEN json_type(body -> '$.{name}') = 'ARRAY' "
            f"THEN COALESCE(TRY_CAST(body -> '$.{name}' AS BIGINT[]), []) "
            f"ELSE CAST([] AS BIGINT[]) END AS {name}")


_CLEAN_FEEDS = f"""
clean AS (
  SELECT object_key, fetched_at,
    TRY_CAST(body ->> '$.scoreboard.gamePk' AS BIGINT) AS gamePk,
    TRY_CAST(body ->> '$.boxscore.teams.away.team.id' AS BIGINT) AS team_id,
    body ->> '$.boxscore.teams.away.team.name' AS team_name,
    {_lineup("away_lineup")}, {_lineup("home_lineup")},
    {_lineup("away_pitcher_lineup")}, {_lineup("home_pitcher_lineup")},
    body ->> '$.gameDate' AS game_date, body ->> '$.venue_name' AS venue_name,
    body ->> '$.weather.condition' AS weather_condition
  FROM usable)"""

CLEAN_GAME_FEEDS_SQL = f"WITH {_USABLE_FEEDS.strip()},\n{_CLEAN_FEEDS.strip()}\nSELECT * FROM clean"

GAME_LINEUP_ENTRIES_SQL = f"""
WITH {_USABLE_FEEDS.strip()},
{_CLEAN_FEEDS.strip()},
lists AS (
  SELECT object_key, fetched_at, gamePk, 'away_lineup' AS lineup, away_lineup AS ids FROM clean
  UNION ALL SELECT object_key, fetched_at, gamePk, 'home_lineup', home_lineup FROM clean
  UNION ALL SELECT object_key, fetched_at, gamePk, 'away_pitcher_lineup', away_pitcher_lineup
    FROM clean
  UNION ALL SELECT object_key, fetched_at, gamePk, 'home_pitcher_lineup', home_pitcher_lineup
    FROM clean)
SELECT object_key, fetched_at, gamePk, lineup,
  CASE WHEN len(ids) = 0 THEN NULL ELSE CAST(i AS INTEGER) END AS slot,
  CASE WHEN len(ids) = 0 THEN NULL ELSE ids[i] END AS playerId
FROM lists, range(1, greatest(len(ids), 1) + 1) AS r(i)"""

LATEST_GAME_FEEDS_SQL = f"""
WITH {_USABLE_FEEDS.strip()},
versions AS (SELECT DISTINCT * FROM usable)
SELECT object_key, arg_max(game_pk, (fetched_at, body, game_pk, request_date)) AS game_pk,
  arg_max(request_date, (fetched_at, body, game_pk, request_date)) AS request_date,
  max(fetched_at) AS fetched_at,
  arg_max(body, (fetched_at, body, game_pk, request_date)) AS body, count(*) AS versions
FROM versions GROUP BY object_key"""

LATEST_SCHEDULE_DOCUMENTS_SQL = """
SELECT path, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id, max(fetched_at) AS fetched_at,
  arg_max(body, (fetched_at, doc_id)) AS body, count(*) AS copies
FROM schedule_docs GROUP BY path"""

_SCHEDULE_SIDES = f"""
docs AS (
  SELECT doc_id, path, body,
    make_date(CAST(regexp_extract(path, '(\\d{{4}})/(\\d{{1,2}})/(\\d{{1,2}})\\.json$', 1) AS INTEGER),
              CAST(regexp_extract(path, '(\\d{{4}})/(\\d{{1,2}})/(\\d{{1,2}})\\.json$', 2) AS INTEGER),
              CAST(regexp_extract(path, '(\\d{{4}})/(\\d{{1,2}})/(\\d{{1,2}})\\.json$', 3) AS INTEGER))
      AS request_date,
    list_contains(json_keys(body), 'ex') AS has_ex
  FROM schedule_docs WHERE {_valid_object("body")}),
side_a AS (
  SELECT d.doc_id, d.request_date, dt ->> '$.date' AS date, g
  FROM docs d, unnest(from_json(d.body -> '$.schedule.dates', '["JSON"]')) AS u(dt),
       unnest(from_json(dt -> '$.games', '["JSON"]')) AS v(g)),
side_b AS (
  SELECT d.doc_id, TRY_CAST(w ->> '$.gamePk' AS BIGINT) AS pk, v
  FROM docs d, unnest(from_json(d.body -> '$.wpa', '["JSON"]')) AS u(w),
       unnest(from_json(w -> '$.wpaValues', '["JSON"]')) AS x(v)
  WHERE NOT d.has_ex)"""

FLATTEN_SCHEDULES_SQL = f"""
WITH {_SCHEDULE_SIDES.strip()},
a AS (
  SELECT doc_id, date, TRY_CAST(g ->> '$.gamePk' AS BIGINT) AS gamePk,
    g ->> '$.season' AS season,
    g ->> '$.teams.home.team.name' AS home_team_name,
    g ->> '$.teams.away.team.name' AS away_team_name,
    TRY_CAST(g ->> '$.teams.home.score' AS BIGINT) AS home_score,
    TRY_CAST(g ->> '$.teams.away.score' AS BIGINT) AS away_score,
    g ->> '$.venue.name' AS venue_name, g ->> '$.status.abstractGameState' AS game_state,
    g ->> '$.linescore.currentInningOrdinal' AS current_inning,
    g ->> '$.officialDate' AS official_date, g ->> '$.gameType' AS game_type,
    g ->> '$.doubleHeader' AS double_header, g ->> '$.gamedayType' AS gameday_type,
    g ->> '$.tiebreaker' AS tiebreaker, TRY_CAST(g ->> '$.gameNumber' AS BIGINT) AS game_number,
    g ->> '$.seasonDisplay' AS season_display, g ->> '$.dayNight' AS day_night,
    TRY_CAST(g ->> '$.scheduledInnings' AS BIGINT) AS scheduled_innings,
    TRY_CAST(g ->> '$.teams.home.leagueRecord.wins' AS BIGINT) AS home_team_wins,
    TRY_CAST(g ->> '$.teams.home.leagueRecord.losses' AS BIGINT) AS home_team_losses,
    TRY_CAST(g ->> '$.teams.away.leagueRecord.wins' AS BIGINT) AS away_team_wins,
    TRY_CAST(g ->> '$.teams.away.leagueRecord.losses' AS BIGINT) AS away_team_losses,
    TRY_CAST(g ->> '$.venue.id' AS BIGINT) AS venue_id,
    TRY_CAST(g ->> '$.teams.home.team.id' AS BIGINT) AS home_team_id,
    TRY_CAST(g ->> '$.teams.away.team.id' AS BIGINT) AS away_team_id
  FROM side_a),
b AS (
  SELECT doc_id, pk,
    TRY_CAST(v ->> '$.homeTeamWinProbability' AS DOUBLE) AS home_team_win_probability,
    TRY_CAST(v ->> '$.awayTeamWinProbability' AS DOUBLE) AS away_team_win_probability,
    TRY_CAST(v ->> '$.homeTeamWinProbabilityAdded' AS DOUBLE)
      AS home_team_win_probability_added,
    TRY_CAST(v ->> '$.hwp' AS DOUBLE) AS hwp, TRY_CAST(v ->> '$.awp' AS DOUBLE) AS awp,
    TRY_CAST(v ->> '$.atBatIndex' AS BIGINT) AS atBatIndex
  FROM side_b)
SELECT COALESCE(a.doc_id, b.doc_id) AS doc_id, COALESCE(a.gamePk, b.pk) AS gamePk,
  a.* EXCLUDE (doc_id, gamePk), b.* EXCLUDE (doc_id, pk)
FROM a FULL OUTER JOIN b ON a.doc_id = b.doc_id AND a.gamePk = b.pk"""

BUILD_GAME_INDEX_SQL = f"""
WITH {_SCHEDULE_SIDES.strip()},
keys AS (SELECT request_date AS Date, TRY_CAST(g ->> '$.gamePk' AS BIGINT) AS GamePk, doc_id
         FROM side_a)
SELECT row_number() OVER (ORDER BY Date NULLS LAST, GamePk, doc_id) AS SerialNumber, Date, GamePk
FROM keys WHERE GamePk IS NOT NULL AND GamePk <> 0"""

_PACKED_COLUMNS = ("nextDayPlayerEngagement", "games", "rosters", "playerBoxScores",
                   "teamBoxScores", "standings", "awards")

QUARANTINE_BAD_INPUTS_SQL = (
    "SELECT 'schedule_docs' AS source, path AS item, doc_id AS ref FROM schedule_docs\n"
    f"WHERE body IS NULL OR NOT {_valid_object('body')}\n"
    "UNION ALL\n"
    "SELECT 'game_feeds', object_key, NULL FROM game_feeds\n"
    f"WHERE http_status = 200 AND body IS NOT NULL AND NOT {_valid_object('body')}\n"
    + "".join(
        f"UNION ALL\nSELECT 'daily_packed', '{c}', date FROM daily_packed\n"
        f"WHERE \"{c}\" IS NOT NULL AND NOT (CASE WHEN json_valid(\"{c}\") "
        f"THEN json_type(\"{c}\") = 'ARRAY' ELSE false END)\n"
        for c in _PACKED_COLUMNS))

# A document was answered: status 200 and a JSON object with at least one key.
_ANSWERED_WELL = f"""(http_status = 200 AND body IS NOT NULL
  AND (CASE WHEN {_valid_object("body")} THEN len(json_keys(body)) > 0 ELSE false END))"""

FETCH_SCHEDULE_DOCUMENTS_SQL = f"""
WITH good AS (
  SELECT *, 'schedules/' || circuit || '/' || year(request_date) || '/' || month(request_date) || '/'
    || day(request_date) || '.json' AS path
  FROM schedule_answers WHERE {_ANSWERED_WELL})
SELECT path, arg_max(answer_id, (answered_at, body)) AS doc_id, max(answered_at) AS fetched_at,
  200 AS http_status, arg_max(body, (answered_at, body)) AS body
FROM good GROUP BY path"""

MISSING_SCHEDULE_DAYS_SQL = f"""
WITH days AS (
  SELECT circuit, CAST(unnest(generate_series(CAST(low AS TIMESTAMP), CAST(high AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT circuit FROM schedule_answers),
    (SELECT min(request_date) AS low, max(request_date) AS high FROM schedule_answers)),
asked AS (
  SELECT circuit, request_date AS day, bool_or(coalesce({_ANSWERED_WELL}, false)) AS landed
  FROM schedule_answers GROUP BY ALL),
missing AS (
  SELECT circuit, day, landed, day - CAST(row_number() OVER (PARTITION BY circuit ORDER BY day) AS INTEGER) AS run
  FROM days LEFT JOIN asked USING (circuit, day) WHERE NOT coalesce(landed, false))
SELECT circuit, min(day) AS first_day, max(day) AS last_day, count(*) AS days, count(landed) AS asked
FROM missing GROUP BY circuit, run"""

STALE_GAME_FEEDS_SQL = f"""
WITH dates AS (
  SELECT doc_id, fetched_at, unnest(CAST(body -> '$.schedule.dates' AS JSON[])) AS d
  FROM schedule_docs WHERE {_valid_object("body")}),
listed AS (SELECT doc_id, fetched_at, d ->> '$.date' AS date, unnest(CAST(d -> '$.games' AS JSON[])) AS g FROM dates),
games AS (
  SELECT TRY_CAST(g ->> '$.gamePk' AS BIGINT) AS gamePk,
    arg_max({{'date': date, 'state': g ->> '$.status.abstractGameState'}}, (fetched_at, doc_id)) AS latest,
    max(fetched_at) AS seen_at
  FROM listed WHERE TRY_CAST(g ->> '$.gamePk' AS BIGINT) <> 0 GROUP BY 1),
latest AS ({LATEST_GAME_FEEDS_SQL}),
feeds AS (
  SELECT game_pk AS gamePk, max(fetched_at) AS landed_at,
    arg_max({{'state': body ->> '$.scoreboard.status'}}, (fetched_at, object_key)).state AS feed_state
  FROM latest GROUP BY 1),
invalid AS (SELECT DISTINCT game_pk FROM ({CLASSIFY_GAME_FETCHES_SQL}) WHERE outcome = 'invalid'),
judged AS (
  SELECT *, latest.date AS date, latest.state AS game_state, CASE
    WHEN landed_at IS NULL THEN CASE WHEN gamePk NOT IN (SELECT game_pk FROM invalid) THEN 'missing' END
    WHEN seen_at > landed_at AND latest.state <> 'Preview' AND latest.state IS DISTINCT FROM feed_state THEN 'changed' END AS reason
  FROM games LEFT JOIN feeds USING (gamePk))
SELECT gamePk, date, reason, game_state, seen_at, feed_state, landed_at FROM judged WHERE reason IS NOT NULL"""
