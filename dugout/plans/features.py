"""Feature tables of the engagement study.

From the unpacked daily dump these functions build the season calendar,
per-game and per-day player statistics, per-team results, in-season standings,
the player-by-day engagement panel and the wide player-day table.

Join strategy: facts are joined on ``(date, playerId)`` or ``(date, teamId)``
and left to Spark's sort-merge / AQE choice; small dimensions such as the
seasons table are broadcast by Spark from their size statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout import schemas
from dugout.functions.columns import (
    innings_as_fraction, month_bucket, no_hitter_flag, pitching_game_score, row_mean,
    streak_lengths, to_date_iso,
)
from dugout.operators.sequences import (
    chunk_positions, chunk_summaries, rows_open_before, rows_since_flag, rows_since_flag_across, rows_since_flag_in_chunk,
    run_position, with_value_of_key,
)


def season_bounds(seasons: DataFrame) -> DataFrame:
    """Seasons with their phase boundaries read as dates."""
    return seasons.select(F.col("seasonId").alias("_seasonId"),
                          *[to_date_iso(F.col(c)).alias(f"_{c}") for c in schemas.SEASON_BOUNDS])


def with_season_labels(df: DataFrame, date_col: str, seasons: DataFrame) -> DataFrame:
    """Add ``inSeason`` and ``seasonPart`` for each row's date (NULL when its year has no season).

    The phase is the first matching rule: before preseason 'Offseason', before
    the regular season 'Preseason', up to the last day of the first half
    'Reg Season 1st Half', before the second half 'All-Star Break', up to the
    regular-season end 'Reg Season 2nd Half', before the postseason
    'Between Reg and Postseason', up to the postseason end 'Postseason', and
    'Offseason' after it.
    """
    # The seasons table is one row per year; Spark broadcasts it from its file
    # statistics, and falls back to a shuffle join if it ever outgrows the limit.
    bounds = season_bounds(seasons)
    d = F.col(date_col)
    joined = df.join(bounds, F.year(d) == F.col("_seasonId"), "left")
    b = {c: F.col(f"_{c}") for c in schemas.SEASON_BOUNDS}
    in_season = F.when(F.col("_seasonId").isNotNull(),
                       (b["regularSeasonStartDate"] <= d) & (d <= b["postSeasonEndDate"]))
    phase = (F.when(F.col("_seasonId").isNull(), F.lit(None).cast("string"))
             .when(d < b["preSeasonStartDate"], "Offseason")
             .when(d < b["regularSeasonStartDate"], "Preseason")
             .when(d <= b["lastDate1stHalf"], "Reg Season 1st Half")
             .when(d < b["firstDate2ndHalf"], "All-Star Break")
             .when(d <= b["regularSeasonEndDate"], "Reg Season 2nd Half")
             .when(d < b["postSeasonStartDate"], "Between Reg and Postseason")
             .when(d <= b["postSeasonEndDate"], "Postseason")
             .otherwise("Offseason"))
    kept = [c for c in df.columns]
    return joined.select(*kept, in_season.alias("inSeason"), phase.alias("seasonPart"))


def season_calendar(engagement: DataFrame, seasons: DataFrame) -> DataFrame:
    """One row per engagement date whose year has a season: year, month, inSeason, seasonPart."""
    dates = (engagement.select(F.col("dailyDataDate").alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    labelled = with_season_labels(dates, "date", seasons)
    return (labelled.where(F.col("seasonPart").isNotNull())
            .select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                    "inSeason", "seasonPart"))


def player_game_stats(box_scores: DataFrame) -> DataFrame:
    """One row per player box score with game team and three pitching measures.

    Keeps the raw counts as well, for the per-day sums.
    """
    c = F.col
    return box_scores.select(
        c("dailyDataDate").alias("date"), "gamePk", "playerId",
        c("teamId").alias("gameTeamId"), c("teamName").alias("gameTeamName"),
        innings_as_fraction(c("inningsPitched")).alias("inningsPitchedAsFrac"),
        pitching_game_score(c("outs"), c("strikeOutsPitching"), c("baseOnBallsPitching"),
                            c("hitsPitching"), c("runsPitching"),
                            c("homeRunsPitching")).alias("pitchingGameScore"),
        no_hitter_flag(c("gamesStartedPitching"), c("inningsPitched"),
                       c("hitsPitching")).alias("noHitter"),
        *schemas.BATTING_COUNTS, *schemas.PITCHING_COUNTS,
    )


PLAYER_GAME_STATS_COLUMNS = ("date", "gamePk", "playerId", "gameTeamId", "gameTeamName",
                             "inningsPitchedAsFrac", "pitchingGameScore", "noHitter")


def player_day_stats(game_stats: DataFrame) -> DataFrame:
    """Per (date, playerId): games, teams, lowest game team and 30 sums (NULLs count as 0)."""
    sums = [F.coalesce(F.sum(F.col(name).cast("double")), F.lit(0.0)).alias(name)
            for name in schemas.PLAYER_DAY_SUMS]
    # Distinct games and teams of one player-day are a handful; exact set sizes
    # avoid the row expansion Spark uses for several distinct counts at once.
    return game_stats.groupBy("date", "playerId").agg(
        F.size(F.collect_set("gamePk")).cast("bigint").alias("numGames"),
        F.size(F.collect_set("gameTeamId")).cast("bigint").alias("numTeams"),
        F.min("gameTeamId").alias("gameTeamId"),
        *sums,
    )


def roster_stint_runs(rosters: DataFrame) -> DataFrame:
    """Position of each roster day inside its run of consecutive equal (team, status) rows.

    Rows are ordered per player by date, team and status code; a NULL team or
    status never continues a run.  Rows count, so an off-season gap does not
    break a run.
    """
    rows = rosters.select("playerId", F.col("dailyDataDate").alias("date"), "teamId", "statusCode")
    order = [F.col("date").asc(), F.col("teamId").asc_nulls_first(),
             F.col("statusCode").asc_nulls_first()]
    return run_position(rows, ["playerId"], order, month_bucket(F.col("date")),
                        ["teamId", "statusCode"], "runPosition")


def scored_games(games: DataFrame) -> DataFrame:
    return games.where(F.col("gameType").isin(*schemas.SCORED_GAME_TYPES)
                       & F.col("homeScore").isNotNull() & F.col("awayScore").isNotNull())


def team_game_results(games: DataFrame) -> DataFrame:
    """Two rows per scored game, one from each side, in a single pass (no union, no shuffle)."""
    def side(team: str, opp: str, home: int):
        return F.struct(
            F.col(f"{team}Id").alias("teamId"), F.col(f"{team}Name").alias("teamName"),
            F.col(f"{opp}Id").alias("oppId"), F.col(f"{opp}Name").alias("oppName"),
            F.col(f"{team}Score").alias("teamScore"), F.col(f"{opp}Score").alias("oppScore"),
            F.col(f"{team}Winner").alias("teamWinner"), F.col(f"{opp}Winner").alias("oppWinner"),
            F.lit(home).alias("isHomeTeam"))

    return scored_games(games).select(
        F.col("dailyDataDate").alias("date"), "gamePk", "gameType",
        F.inline(F.array(side("home", "away", 1), side("away", "home", 0))))


def team_day_stats(games: DataFrame, team_box_scores: DataFrame) -> DataFrame:
    """Per (date, team, game type, opponent): distinct games, wins, losses, runs for and against.

    Only scored games that have a box score for the team count; repeated box
    score matches multiply, as an inner join does.
    """
    sides = team_game_results(games)
    box = team_box_scores.select(F.col("dailyDataDate").alias("date"), "gamePk", "teamId")
    matched = sides.join(box, ["date", "gamePk", "teamId"], "inner")
    return matched.groupBy("date", "teamId", "gameType", "oppId", "oppName").agg(
        F.count_distinct("gamePk").alias("numGamesTeam"),
        F.count(F.when(F.col("teamWinner"), 1)).alias("winsTeam"),
        F.count(F.when(F.col("oppWinner"), 1)).alias("lossesTeam"),
        F.sum("teamScore").cast("bigint").alias("runsScoredTeam"),
        F.sum("oppScore").cast("bigint").alias("runsAllowedTeam"),
    )


def in_season_standings(standings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Standings on in-season calendar dates, with ranks, win share and streak lengths."""
    in_season_dates = calendar.where(F.col("inSeason")).select("date")
    rows = standings.withColumnRenamed("dailyDataDate", "date")
    kept = rows.join(in_season_dates, "date", "left_semi")
    win, loss = streak_lengths(F.col("streakCode"))
    return kept.select(
        "date", "teamId",
        F.col("divisionRank").alias("divisionRankTeam"),
        F.col("leagueRank").alias("leagueRankTeam"),
        F.col("wildCardRank").alias("wildCardRankTeam"),
        F.col("pct").alias("winPctTeam"),
        win.alias("winStreakTeam"), loss.alias("lossStreakTeam"),
    )


PANEL_COLUMNS = ("date", "playerId", *schemas.TARGETS, "targetAvg", "year", "month", "quarter",
                 "inSeason", "seasonPart", "rosterTeamId", "gameTeamId", "gameday", "flag")


def engagement_panel(engagement: DataFrame, rosters: DataFrame, game_teams: DataFrame,
                     seasons: DataFrame) -> DataFrame:
    """The player-by-day panel.

    One row per engagement record (more when a player has several roster rows
    that day), with the target mean, calendar labels, roster team, game team
    (from ``game_teams(date, playerId, gameTeamId)``) and game-day flag.
    """
    t = [F.col(name) for name in schemas.TARGETS]
    base = engagement.select(F.col("dailyDataDate").alias("date"), "playerId", *t)
    base = base.withColumn("targetAvg", row_mean(t))
    roster = rosters.select(F.col("dailyDataDate").alias("date"), "playerId",
                            F.col("teamId").alias("rosterTeamId"))
    panel = (base.join(roster, ["date", "playerId"], "left")
             .join(game_teams, ["date", "playerId"], "left"))
    panel = panel.select(
        *panel.columns,
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.col("gameTeamId").isNotNull().alias("gameday"),
    ).withColumn("flag", F.when(F.col("gameday"), F.lit(0)).otherwise(F.lit(-1)))
    return with_season_labels(panel, "date", seasons).select(*PANEL_COLUMNS)


def _player_history_order() -> list[Column]:
    return [F.col("date").asc(), F.col("rosterTeamId").asc_nulls_first(),
            *[F.col(name).asc_nulls_first() for name in schemas.TARGETS]]


_MONTH_POSITIONS = ("monthRow", "monthGameRow")


def player_months(panel: DataFrame) -> DataFrame:
    """What later months need to know of each player's month: ``monthRow``, its rows, and ``monthGameRow``, the last on a game day."""
    rows = panel.select("playerId", "date", "year", "month", "gameday")
    rows = chunk_positions(rows, ["playerId"], ["year", "month"], [F.col("date").asc()], F.col("gameday"), *_MONTH_POSITIONS)
    return chunk_summaries(rows, ["playerId"], ["year", "month"], *_MONTH_POSITIONS)


def with_open_rows(months: DataFrame, output_col: str = "openRows") -> DataFrame:
    """Add to all ``player_months`` the rows since the player's last game when the month begins."""
    return rows_open_before(months, ["playerId"], ["year", "month"], *_MONTH_POSITIONS, output_col)


def with_month_positions(rows: DataFrame, months: DataFrame, label: str) -> DataFrame:
    """Add ``openRows`` of ``months`` and each row's ``monthRow`` and ``monthGameRow``; rows then lie by month.

    ``label`` names the month in both.  Repeats of game-day rows don't matter, as only rows after them are counted.
    """
    order = _player_history_order()
    placed = with_value_of_key(rows, months, [label, "playerId"], order, "openRows")
    return chunk_positions(placed, ["playerId"], [label], order, F.col("gameday"), *_MONTH_POSITIONS)


def with_days_from_positions(rows: DataFrame) -> DataFrame:
    """Turn what ``with_month_positions`` added into ``daysSinceLastGame``."""
    return (rows.withColumn("daysSinceLastGame", rows_since_flag_in_chunk(*_MONTH_POSITIONS, "openRows"))
            .drop(*_MONTH_POSITIONS, "openRows"))


def with_days_across_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """The same where earlier months have changed since: count on from all ``player_months`` as they are now."""
    return rows_since_flag_across(rows.drop("openRows"), months, ["playerId"], ["year", "month"], *_MONTH_POSITIONS,
                                  "daysSinceLastGame")


def with_days_since_last_game(panel: DataFrame) -> DataFrame:
    """Add ``daysSinceLastGame``: the rows since the player's last game day, 0 on a game day.

    This orders each player's whole history, so only analyses that need it add it.
    """
    return rows_since_flag(panel, ["playerId"], _player_history_order(), month_bucket(F.col("date")),
                           F.col("gameday"), "daysSinceLastGame").select(*PANEL_COLUMNS, "daysSinceLastGame")


def with_day_facts(panel: DataFrame, rosters: DataFrame, day_stats: DataFrame, team_days: DataFrame,
                   standings: DataFrame) -> DataFrame:
    """The panel with roster status, day stats, and the team's day stats and standing of the game team in ``day_stats``.

    Left joins throughout, so every panel row stays; a game team with several
    team-day rows (two opponents or game types on one date) repeats the row.
    All that a player's day needs is brought together first, as the panel then
    stays where its own joins on ``(date, playerId)`` have put it.
    """
    statuses = (rosters.groupBy(F.col("dailyDataDate").alias("date"), "playerId")
                .agg(F.collect_set(F.struct("teamId", "statusCode", "status")).alias("_statuses")))
    # A player has one status a day and team; were there several, the first by code counts.
    status = F.array_min(F.filter("_statuses", lambda s: s["teamId"] == F.col("rosterTeamId")))
    games = (day_stats
             .join(team_days.withColumnRenamed("teamId", "gameTeamId"), ["date", "gameTeamId"], "left")
             .join(standings.withColumnRenamed("teamId", "gameTeamId"), ["date", "gameTeamId"], "left")
             .drop("gameTeamId"))
    return (panel.join(statuses, ["date", "playerId"], "left")
            .withColumn("_status", status)
            .withColumns({"rosterStatusCode": F.col("_status.statusCode"), "rosterStatus": F.col("_status.status")})
            .drop("_statuses", "_status")
            .join(games, ["date", "playerId"], "left"))


def with_names(rows: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Add player attributes and the names of roster and game team."""
    player_attrs = players.select(
        "playerId", "playerName", "DOB", "mlbDebutDate", "birthCity", "birthStateProvince",
        "birthCountry", "heightInches", "weight", "primaryPositionCode", "primaryPositionName")
    roster_names = teams.select(F.col("id").alias("rosterTeamId"),
                                F.col("teamName").alias("rosterTeamName"))
    game_names = teams.select(F.col("id").alias("gameTeamId"),
                              F.col("teamName").alias("gameTeamName"))
    return (rows
            .join(player_attrs, "playerId", "left")
            .join(roster_names, "rosterTeamId", "left")
            .join(game_names, "gameTeamId", "left"))


def wide_table(panel: DataFrame, players: DataFrame, teams: DataFrame, rosters: DataFrame,
               day_stats: DataFrame, team_days: DataFrame, standings: DataFrame) -> DataFrame:
    """The wide player-day table: panel, player attributes, roster status, team names, day and team stats."""
    return with_names(with_day_facts(panel, rosters, day_stats, team_days, standings), players, teams)
