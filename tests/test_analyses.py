"""Analyses of a small made-up panel, with expected values worked out by hand."""

import datetime as dt

import pytest

from dugout.plans import analyses, features, forecast, games

PANEL = ("date date, playerId bigint, target1 double, target2 double, target3 double, target4 double, "
         "targetAvg double, year int, month int, seasonPart string, rosterTeamId bigint, gameTeamId bigint, "
         "gameday boolean, daysSinceLastGame int")
APR, MAY, NEXT = dt.date(2019, 4, 1), dt.date(2019, 5, 1), dt.date(2020, 5, 1)


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame([
        (APR, 1, 1.0, 2.0, 3.0, 6.0, 3.0, 2019, 4, "Preseason", 10, 10, True, 0),
        (APR, 2, 3.0, 2.0, 1.0, None, 2.0, 2019, 4, "Preseason", 20, None, False, 1),
        (MAY, 1, 5.0, 4.0, 3.0, 8.0, 5.0, 2019, 5, "Postseason", 10, None, False, 1),
        (MAY, 2, None, None, None, None, None, 2019, 5, "Postseason", 20, 20, True, 0),
        (NEXT, 1, 7.0, 8.0, 9.0, 4.0, 7.0, 2020, 5, None, None, None, False, 2),
        (NEXT, 3, 1.0, 1.0, 1.0, 1.0, 1.0, 2020, 5, None, 30, 30, True, 0)], PANEL)


@pytest.fixture(scope="module")
def players(spark):
    return spark.createDataFrame([
        (1, "Ann", "1990-04-01", "2018-04-01", "USA", 200, "Pitcher"),
        (2, "Bo", "1999-04-02", None, "Cuba", None, "Catcher"), (3, "Ann", None, None, None, 180, "Pitcher")],
        "playerId bigint, playerName string, DOB string, mlbDebutDate string, birthCountry string, weight int, "
        "primaryPositionName string")


@pytest.fixture(scope="module")
def teams(spark):
    return spark.createDataFrame([(10, "Owls"), (20, "Elks"), (30, "Owls")], "id bigint, teamName string")


@pytest.fixture(scope="module")
def team_days(spark):
    return spark.createDataFrame(
        [(APR, 10, "R", 99, "X", 1, 1, 0, 4, 2), (MAY, 20, "S", 99, "X", 1, 0, 1, 0, 2), (NEXT, 30, "R", 99, "X", 2, 1, 1, 4, 6)],
        "date date, teamId bigint, gameType string, oppId bigint, oppName string, numGamesTeam bigint, winsTeam bigint, "
        "lossesTeam bigint, runsScoredTeam bigint, runsAllowedTeam bigint")


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_means_over_days_and_months(panel):
    assert rows(analyses.daily_target_means(panel)) == [
        (APR, 2.0, 2.0, 2.0, 6.0, 2.5), (MAY, 5.0, 4.0, 3.0, 8.0, 5.0), (NEXT, 4.0, 4.5, 5.0, 2.5, 4.0)]
    assert rows(analyses.monthly_seasonality(panel)) == [
        (4, 2.0, 2.0, 2.0, 6.0), (5, 13 / 3, 13 / 3, 13 / 3, 13 / 3)]
    assert rows(analyses.player_target_means(panel))[1:] == [(2, 3.0, 2.0, 1.0, None), (3, 1.0, 1.0, 1.0, 1.0)]


def test_correlations_and_pairs_of_daily_means(spark):
    means = spark.createDataFrame([(APR, 1.0, 2.0, 3.0, 5.0, 1.0), (MAY, 2.0, 4.0, 2.0, 5.0, 2.0),
                                   (NEXT, 3.0, 6.0, 1.0, 5.0, 4.0)],
                                  "date date, target1 double, target2 double, target3 double, target4 double, targetAvg double")
    r = {(a, b): v for a, b, v in rows(analyses.target_correlation_matrix(means))}
    assert len(r) == 25
    assert (r["target1", "target1"], r["target4", "target4"], r["target1", "target4"]) == (1.0, None, None)
    assert (r["target1", "target2"], r["target3", "target1"]) == (pytest.approx(1), pytest.approx(-1))
    assert r["target1", "targetAvg"] == pytest.approx(3 / (2 * 14 / 3) ** 0.5)
    pairs = [(x, y) for day, pair, x, y in rows(analyses.target_pairs(means)) if pair == "target1_target3"]
    assert sorted(pairs) == [(1.0, 3.0), (2.0, 2.0), (3.0, 1.0)]


def test_game_days_and_rest(panel, players):
    assert rows(analyses.gameday_effect(panel)) == [(False, 14 / 3, 3), (True, 2.0, 3)]
    assert rows(analyses.engagement_decay(panel)) == [(0, 2.0, 3), (1, 3.5, 2), (2, 7.0, 1)]
    assert rows(analyses.rest_day_counts(panel, 1)) == [(0, 3), (1, 2)]
    # The two players named Ann count as one name.
    assert rows(analyses.top_inactive_players(panel, players, threshold=1)) == [(1, "Ann", 6.0), (2, "Bo", 2.0)]


def test_player_rankings(panel, players):
    top = analyses.top_players(panel, players)
    assert rows(top) == [(1, 1, 5.0, "Ann", "Pitcher"), (2, 2, 2.0, "Bo", "Catcher"), (3, 3, 1.0, "Ann", "Pitcher")]
    assert rows(analyses.top_players_position_share(top)) == [("Catcher", 1, 0.25), ("Pitcher", 2, 0.75)]
    assert rows(analyses.top_players_monthly(panel, players, 1)) == [
        (1, 2019, 4, "2019_4", 3.0, "Ann", "Pitcher"), (1, 2019, 5, "2019_5", 5.0, "Ann", "Pitcher"),
        (1, 2020, 5, "2020_5", 7.0, "Ann", "Pitcher")]
    assert rows(analyses.position_summary(panel, players)) == [("Catcher", 2.0, 1), ("Pitcher", 4.0, 2)]


def test_demographics(panel, players):
    got = {(d, v): (avg, n) for d, v, avg, n in rows(analyses.demographic_profiles(panel, players))}
    assert got["birthCountry", "USA"] == (5.0, 3)
    assert got["weight", "180"] == (1.0, 1) and got["weight", "200"] == (5.0, 3)
    # Ann turns 29 on the first day, by years of 365 days; Bo, without a debut, counts as -1.
    assert got["age", "29"] == (4.0, 2) and got["age", "30"] == (7.0, 1)
    assert got["yearsSinceDebut", "1"] == (4.0, 2) and got["yearsSinceDebut", "-1"] == (1.5, 3)


def test_teams_by_season_and_month(panel, teams, team_days):
    assert rows(analyses.teams_per_year(panel, teams)) == [(2019, 2), (2020, 1)]
    assert rows(analyses.team_season_summary(panel, teams, team_days)) == [
        ("Elks", 2019, 2.0, 0, 1, 0.0, "Elks_2019"), ("Owls", 2019, 4.0, 1, 1, 1.0, "Owls_2019"),
        ("Owls", 2020, 1.0, 1, 2, 0.5, "Owls_2020")]
    monthly = analyses.team_monthly_means(panel, teams)
    assert ("Owls", 2019, 5, 5.0, "5_2019", MAY) in rows(monthly)
    assert rows(analyses.team_monthly_leaderboard(monthly, 1)) == [
        (2019, 4, 1, "Owls", 3.0), (2019, 5, 1, "Owls", 5.0), (2020, 5, 1, "Owls", 1.0)]


def test_profiles_by_team_results(spark, panel, team_days):
    standings = spark.createDataFrame([(APR, 10, 1, 4), (MAY, 20, 1, None), (NEXT, 30, 2, 4)],
                                      "date date, teamId bigint, divisionRankTeam bigint, leagueRankTeam bigint")
    assert rows(analyses.engagement_by_standing(panel, standings)) == [
        ("division", 1, 3.0, 2), ("division", 2, 1.0, 1), ("league", 4, 2.0, 2)]
    assert rows(analyses.engagement_by_game_type(panel, team_days)) == [("R", 2.0, 2), ("S", None, 1)]
    assert rows(analyses.engagement_by_season_phase(panel)) == [("Postseason", 5.0, 2), ("Preseason", 2.5, 2)]
    assert rows(analyses.engagement_by_team_runs(panel, team_days)) == [(0, None, 0), (4, 2.0, 2)]


def test_profiles_by_player_results(spark, panel, team_days):
    stats = spark.createDataFrame(
        [(APR, 1, 10, 2.0, 1.0, 3.0, 0.0, 0.0, 50.0), (MAY, 2, 20, 0.0, 0.0, 0.0, 1.0, 4.0, 40.0),
         (NEXT, 3, 30, 2.0, 1.0, 0.0, 0.0, 4.0, 50.0)],
        "date date, playerId bigint, gameTeamId bigint, runsScored double, homeRuns double, rbi double, "
        "strikeOuts double, runsPitching double, pitchingGameScore double")
    days = analyses.game_day_rows(panel, stats, team_days)
    assert rows(analyses.engagement_by_pitching_score(days)) == [(40.0, None, 1), (50.0, 2.0, 2)]
    assert rows(analyses.engagement_by_runs_and_homers(days)) == [(0.0, 0.0, None, 0), (2.0, 1.0, 2.0, 2)]
    assert rows(analyses.engagement_by_rbi(days)) == [(0.0, 1.0), (3.0, 3.0)]
    assert rows(analyses.engagement_by_strikeouts(days)) == [(0.0, 2.0, 2), (1.0, None, 0)]
    assert rows(analyses.engagement_by_runs_allowed(days)) == [(0.0, 3.0, 1), (4.0, 1.0, 1)]


def test_field_profile_counts_records_and_values(spark):
    records = spark.createDataFrame([({"a": "1", "b": None},), ({"a": "2"},), ({},), (None,)], "r map<string,string>")
    assert rows(analyses.field_profile(records, "r")) == [("a", 4, 2), ("b", 4, 0)]


def test_engagement_around_awards(spark):
    day = dt.date(2021, 5, 10)
    engagement = spark.createDataFrame(
        [(day + dt.timedelta(k), 1, v, v, None, None) for k, v in ((0, 6.0), (1, 3.0), (30, 3.0))]
        + [(day, 2, None, None, None, None), (day, 3, 9.0, 9.0, 9.0, 9.0)],
        "dailyDataDate date, playerId bigint, target1 double, target2 double, target3 double, target4 double")
    awards = spark.createDataFrame([(1, day), (1, day), (1, day + dt.timedelta(1)), (2, day), (None, day), (3, None)],
                                   "playerId bigint, awardDate date")
    got = {r[0]: tuple(r)[1:] for r in analyses.engagement_around_awards(engagement, awards).collect()}
    assert sorted(got) == list(range(-7, 15))
    assert got[0] == (3, 4.5, 4.0, 1.125)  # 6 and 3 for two awards; the record without values counts as one, too
    assert got[-1] == (1, 6.0, 4.0, 1.5) and got[1] == (1, 3.0, 4.0, 0.75)
    assert got[5] == (0, None, None, None)


def test_wide_table_has_attributes_status_and_team_names(spark, panel, teams, team_days):
    players = spark.createDataFrame(
        [(1, "Ann", "1990-04-01", None, "X", None, "USA", 70, 200, "1", "Pitcher")],
        "playerId bigint, playerName string, DOB string, mlbDebutDate string, birthCity string, birthStateProvince string, "
        "birthCountry string, heightInches int, weight int, primaryPositionCode string, primaryPositionName string")
    rosters = spark.createDataFrame([(APR, 1, 10, "A", "Active"), (MAY, 1, 10, "D10", "Injured 10-Day")],
                                    "dailyDataDate date, playerId bigint, teamId bigint, statusCode string, status string")
    stats = spark.createDataFrame([(APR, 1, 10, 2.0)], "date date, playerId bigint, gameTeamId bigint, runsScored double")
    standings = spark.createDataFrame([(APR, 10, 3)], "date date, teamId bigint, divisionRankTeam bigint")
    wide = features.wide_table(panel, players, teams, rosters, stats, team_days, standings)
    got = {(r.date, r.playerId): r for r in wide.collect()}
    assert len(got) == wide.count() == 6
    first, second = got[APR, 1], got[MAY, 1]
    assert (first.playerName, first.rosterStatusCode, first.rosterStatus, first.rosterTeamName, first.gameTeamName,
            first.runsScored, first.winsTeam, first.divisionRankTeam) == ("Ann", "A", "Active", "Owls", "Owls", 2.0, 1, 3)
    assert (second.rosterStatus, second.gameTeamName, second.runsScored) == ("Injured 10-Day", None, None)
    assert got[APR, 2].rosterStatus is None


def test_scores_of_three_sources(spark):
    def source(ddl, values):
        return spark.createDataFrame(values, ddl)

    def listed(pk, home, away):
        return (f'{{"gamePk":{pk},"teams":{{"home":{{"score":{home}}},"away":{{"score":{away}}}}}}}')

    t = dt.datetime(2021, 5, 2)
    docs = source("doc_id bigint, path string, fetched_at timestamp_ntz, body string", [
        (i, "schedules/c0/2021/5/1.json", t + dt.timedelta(i),
         f'{{"schedule":{{"dates":[{{"games":[{",".join(games_)}]}}]}}}}')
        for i, games_ in enumerate([[listed(1, 0, 0)], [listed(1, 3, 2), listed(2, 1, 0), listed(3, "null", "null")]])])
    feeds = source("game_pk bigint, request_date date, object_key string, fetched_at timestamp_ntz, http_status int, "
                   "fetch_error string, body string",
                   [(pk, MAY, f"games/{pk}.json", t, 200, None,
                     f'{{"boxscore":{{"teams":{{"home":{{"teamStats":{{"runs":{runs}}}}}}}}}}}') for pk, runs in ((1, 3), (2, 4))])
    dump = source("dailyDataDate date, gamePk bigint, homeScore bigint, awayScore bigint",
                  [(APR, 1, 9, 9), (MAY, 1, None, 2), (MAY, 4, 5, 6), (MAY, None, 1, 1)])
    got = {r[0]: tuple(r)[1:] for r in games.reconcile_game_scores(docs, feeds, dump).collect()}
    assert got == {1: (3, 2, 3, None, None, 2, 3, True), 2: (1, 0, 4, None, None, None, 2, False),
                   3: (None, None, None, None, None, None, 1, None), 4: (None, None, None, None, 5, 6, 1, None)}


def test_comeback_of_a_game(spark):
    values = ",".join(f'{{"homeTeamWinProbability":{h},"awayTeamWinProbability":{100 - h},'
                      f'"homeTeamWinProbabilityAdded":{d},"atBatIndex":{i}}}'
                      for i, (h, d) in enumerate([(55, 5), (50, -5), (45, -5), (60, 15), (45, -15)]))
    body = ('{"schedule":{"dates":[{"games":[{"gamePk":7,"teams":{"home":{"score":1},"away":{"score":2}}}]}]},'
            f'"wpa":[{{"gamePk":7,"wpaValues":[{values}]}}]}}')
    t = dt.datetime(2021, 5, 2)
    docs = spark.createDataFrame([(1, "schedules/c0/2021/5/1.json", t, "{}"),
                                  (2, "schedules/c0/2021/5/1.json", t + dt.timedelta(1), body)],
                                 "doc_id bigint, path string, fetched_at timestamp_ntz, body string")
    (row,) = games.game_comebacks(docs).collect()
    assert tuple(row) == (2, 7, 1, 2, "away", 5, 40.0, 15.0, 3, 3)


def test_forecast_sees_no_later_targets(spark):
    start, cutoff = dt.date(2020, 1, 1), dt.date(2020, 6, 1)
    ddl = "dailyDataDate date, playerId bigint, target1 double, target2 double, target3 double, target4 double"

    def records(later):
        return spark.createDataFrame(
            [(start + dt.timedelta(d), p, *[float(p * (1 + d % 7)) if d < 180 else later] * 4)
             for d in range(200) for p in (1, 2, 3)] + [(dt.date(2020, 7, 1), 9, None, None, None, None)], ddl)

    played = spark.createDataFrame([(start, 1, 10)], "date date, playerId bigint, gameTeamId bigint")
    one, other = (rows(forecast.forecast_next_day_engagement(records(v), played, cutoff)) for v in (1.0, 90.0))
    assert len(one) == 48 * 3 + 1
    day = start + dt.timedelta(180)
    assert [r for r in one if r[0] <= day] == [r for r in other if r[0] <= day]
    assert one != other
    assert all(0 <= v <= 100 for r in one for v in r[2:])
