"""Hand-built edge cases of the feature tables and analyses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dugout import schemas
from dugout.plans import analyses, features
from sql_compare import assert_same_rows

D = dt.date(2019, 5, 1)


def box_rows(spark, rows):
    """Typed player box score records: (gamePk, teamId, playerId, pitching dict)."""
    cols = [name for name, _ in schemas.PLAYER_BOX_FIELDS]
    data = []
    for pk, team, player, values in rows:
        rec = {c: None for c in cols}
        rec.update({"gamePk": pk, "teamId": team, "playerId": player, "teamName": f"T{team}"})
        rec.update(values)
        data.append((D, *[rec[c] for c in cols]))
    types = {"long": "bigint", "double": "double", "bool": "boolean", "date": "date", "str": "string"}
    ddl = "dailyDataDate date, " + ", ".join(f"{n} {types[k]}" for n, k in schemas.PLAYER_BOX_FIELDS)
    return spark.createDataFrame(data, ddl)


def test_batter_with_two_games_for_two_teams(spark):
    rows = [(1, 20, 7, {"runsScored": 1.0, "hits": 2.0}), (2, 10, 7, {"runsScored": 0.0}),
            (3, 10, 8, {"gamesStartedPitching": 1.0, "inningsPitched": 9.0, "outs": 27.0,
                        "strikeOutsPitching": 10.0, "baseOnBallsPitching": 1.0,
                        "hitsPitching": 0.0, "runsPitching": 0.0, "homeRunsPitching": 0.0})]
    stats = features.player_day_stats(features.player_game_stats(box_rows(spark, rows)))
    got = {r.playerId: r for r in stats.collect()}
    batter = got[7]
    assert (batter.numGames, batter.numTeams, batter.gameTeamId) == (2, 2, 10)
    assert batter.runsScored == 1.0 and batter.hits == 2.0
    assert batter.runsPitching == 0.0 and batter.pitchingGameScore == 0.0
    pitcher = got[8]
    assert pitcher.pitchingGameScore == 102.0 and pitcher.noHitter == 1.0


def test_team_with_two_opponents_repeats_wide_rows(spark):
    games = spark.createDataFrame(
        [(D, 1, "R", 10, "A", 2, True, 20, "B", 1, False),
         (D, 2, "R", 10, "A", 0, False, 30, "C", 5, True),
         (D, 3, "S", 10, "A", 1, True, 40, "E", 0, False)],
        "dailyDataDate date, gamePk bigint, gameType string, homeId bigint, homeName string, "
        "homeScore bigint, homeWinner boolean, awayId bigint, awayName string, awayScore bigint, "
        "awayWinner boolean")
    box = spark.createDataFrame([(D, pk, t) for pk, t in ((1, 10), (1, 20), (2, 10), (2, 30), (3, 10))],
                                "dailyDataDate date, gamePk bigint, teamId bigint")
    results = features.team_game_results(games)
    assert results.count() == 4  # the spring game does not count
    team_days = features.team_day_stats(games, box)
    mine = {(r.oppId, r.gameType): r for r in team_days.where(F.col("teamId") == 10).collect()}
    assert set(mine) == {(20, "R"), (30, "R")}
    assert (mine[(20, "R")].winsTeam, mine[(30, "R")].lossesTeam) == (1, 1)
    panel = spark.createDataFrame([(D, 7, 10, 1.0), (D, 8, None, 2.0)],
                                  "date date, playerId bigint, gameTeamId bigint, targetAvg double")
    wide = analyses.with_team_days(panel, team_days)
    assert wide.where(F.col("playerId") == 7).count() == 2
    assert wide.where(F.col("playerId") == 8).count() == 1


def test_top_concentration_needs_exactly_k_ranks(spark):
    rows = []
    for i in range(9):
        rows.append((100 + i, 1, float(i + 1)))        # team 1: nine players
    for i in range(12):
        rows.append((200 + i, 2, float(i + 1)))        # team 2: twelve players
    for i, v in enumerate([10, 9, 8, 7, 6, 5, 4, 3, 2, 1, 1]):
        rows.append((300 + i, 3, float(v)))            # team 3: two players tie at rank ten
    panel = spark.createDataFrame([(D, p, t, v) for p, t, v in rows],
                                  "date date, playerId bigint, rosterTeamId bigint, targetAvg double")
    players = spark.createDataFrame([(p, f"P{p}") for p, _, _ in rows], "playerId bigint, playerName string")
    teams = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three")], "id bigint, teamName string")
    got = analyses.team_top_concentration(panel, players, teams, 10).collect()
    by_team = {}
    for r in got:
        by_team.setdefault(r.rosterTeamName, []).append(r)
    assert "One" not in by_team
    two = by_team["Two"]
    assert len(two) == 1 and two[0].m == 3.0
    assert two[0].top_score == pytest.approx(sum(range(3, 13)))
    assert two[0].pct_top == pytest.approx(sum(range(3, 13)) / sum(range(1, 13)))
    three = by_team["Three"]
    assert len(three) == 2 and {r.m for r in three} == {1.0}
    # The running sum is per row, so the tied players get 54 + 1 and 54 + 2.
    assert sorted(r.top_score for r in three) == pytest.approx([55.0, 56.0])
    assert {r.team_sum for r in three} == {56.0}


def test_baseline_blend_example(spark):
    panel = spark.createDataFrame([(1, float(v), None, None, None) for v in (1, 2, 3, 10)],
                                  "playerId bigint, target1 double, target2 double, "
                                  "target3 double, target4 double")
    row = analyses.player_baseline_blend(panel).collect()[0]
    assert row.target1 == pytest.approx(2.7625)
    assert row.target2 is None


def test_days_since_last_game_is_zero_exactly_on_game_days(spark, tables_root):
    import os

    from dugout import jobs

    panel = jobs.engagement_panel(spark, os.path.join(tables_root, "odd"))
    bad = panel.where((F.col("daysSinceLastGame") == 0) != F.col("gameday")).count()
    assert bad == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, tables_root):
    import os

    from dugout import jobs

    tables = os.path.join(tables_root, "odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            study = jobs.EngagementStudy(spark, tables)
            results.append([tuple(r) for r in study.panel_with_rest().collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(results[0], results[1])
