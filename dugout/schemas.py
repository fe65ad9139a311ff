"""Declared record layouts of the packed daily dump.

Each sub-table of the dump is a JSON array of records.  Fields are parsed as
text first (Spark keeps the literal text of numbers) and then converted with
``functions.columns.convert``, so values such as ``"3"`` or ``".519"`` are read
as numbers and a stray string never voids the rest of a record.

Kinds: ``long`` (bigint), ``double``, ``bool``, ``date`` (ISO text), ``str``.
"""

from __future__ import annotations

# Sub-table columns of the packed daily dump, in their stored order.
PACKED_CELL_COLUMNS = (
    "nextDayPlayerEngagement", "games", "rosters", "playerBoxScores",
    "teamBoxScores", "standings", "awards",
)

ENGAGEMENT_FIELDS = (
    ("engagementMetricsDate", "date"), ("playerId", "long"),
    ("target1", "double"), ("target2", "double"), ("target3", "double"), ("target4", "double"),
)

ROSTER_FIELDS = (
    ("playerId", "long"), ("gameDate", "date"), ("teamId", "long"),
    ("statusCode", "str"), ("status", "str"),
)

GAME_FIELDS = (
    ("gamePk", "long"), ("gameType", "str"), ("season", "long"), ("gameDate", "date"),
    ("detailedGameState", "str"), ("gameNumber", "long"), ("doubleHeader", "str"),
    ("isTie", "bool"), ("homeId", "long"), ("homeName", "str"), ("homeScore", "long"),
    ("homeWinner", "bool"), ("awayId", "long"), ("awayName", "str"), ("awayScore", "long"),
    ("awayWinner", "bool"),
)

# The 17 batting counts of a player box score.
BATTING_COUNTS = (
    "runsScored", "homeRuns", "strikeOuts", "baseOnBalls", "hits", "hitByPitch", "atBats",
    "caughtStealing", "stolenBases", "groundIntoDoublePlay", "groundIntoTriplePlay",
    "plateAppearances", "totalBases", "rbi", "leftOnBase", "sacBunts", "sacFlies",
)

# The pitching counts that are summed per player and day.
PITCHING_COUNTS = (
    "gamesStartedPitching", "runsPitching", "homeRunsPitching", "strikeOutsPitching",
    "baseOnBallsPitching", "hitsPitching", "earnedRuns", "battersFaced", "saves", "blownSaves",
)

PLAYER_BOX_FIELDS = (
    ("home", "long"), ("gamePk", "long"), ("gameDate", "date"), ("teamId", "long"),
    ("teamName", "str"), ("playerId", "long"), ("playerName", "str"),
    ("positionCode", "str"), ("positionName", "str"), ("battingOrder", "str"),
    *((name, "double") for name in BATTING_COUNTS),
    *((name, "double") for name in PITCHING_COUNTS),
    ("inningsPitched", "double"), ("outs", "double"),
)

# The 30 per-day sums of player_day_stats, in output order.
PLAYER_DAY_SUMS = (
    "runsScored", "homeRuns", "strikeOuts", "baseOnBalls", "hits", "hitByPitch", "atBats",
    "caughtStealing", "stolenBases", "groundIntoDoublePlay", "groundIntoTriplePlay",
    "plateAppearances", "totalBases", "rbi", "leftOnBase", "sacBunts", "sacFlies",
    "gamesStartedPitching", "runsPitching", "homeRunsPitching", "strikeOutsPitching",
    "baseOnBallsPitching", "hitsPitching", "inningsPitchedAsFrac", "earnedRuns",
    "battersFaced", "saves", "blownSaves", "pitchingGameScore", "noHitter",
)

TEAM_BOX_FIELDS = (
    ("home", "long"), ("teamId", "long"), ("gamePk", "long"), ("gameDate", "date"),
    ("gameTimeUTC", "str"), ("runsScored", "long"), ("hits", "long"),
    ("plateAppearances", "long"), ("runsPitching", "long"), ("numBatters", "long"),
    ("numPitchers", "long"),
)

# Team box score statistics that are carried with a ``Team`` suffix.
TEAM_BOX_STATS = ("runsScored", "hits", "plateAppearances", "runsPitching")

STANDINGS_FIELDS = (
    ("season", "long"), ("gameDate", "date"), ("divisionId", "long"), ("teamId", "long"),
    ("teamName", "str"), ("streakCode", "str"), ("divisionRank", "long"),
    ("leagueRank", "long"), ("wildCardRank", "long"), ("wins", "long"), ("losses", "long"),
    ("pct", "double"),
)

AWARD_FIELDS = (
    ("awardId", "str"), ("awardName", "str"), ("awardDate", "date"), ("awardSeason", "long"),
    ("playerId", "long"), ("playerName", "str"),
)

TARGETS = ("target1", "target2", "target3", "target4")

# Game types whose results count for team statistics.
SCORED_GAME_TYPES = ("R", "F", "D", "L", "W", "C", "P")

# Season bounds read from the seasons table, all ``yyyy-MM-dd`` text.
SEASON_BOUNDS = (
    "preSeasonStartDate", "regularSeasonStartDate", "lastDate1stHalf", "firstDate2ndHalf",
    "regularSeasonEndDate", "postSeasonStartDate", "postSeasonEndDate",
)
