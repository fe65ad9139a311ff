import datetime as dt

from dugout import jobs
from dugout.sources.packed import PackedDump, invalid_cells

PACKED_DDL = ("date bigint, nextDayPlayerEngagement string, games string, rosters string, "
              "playerBoxScores string, teamBoxScores string, standings string, awards string")


def packed_rows(spark, rows):
    full = [tuple(list(r) + [None] * (8 - len(r))) for r in rows]
    return spark.createDataFrame(full, PACKED_DDL)


def test_unpack_engagement_odd_cells(spark):
    # Made-up dump cells: valid, repeated row, string numbers, a bare object,
    # a truncated array, an empty array and a NULL cell.
    good = ('[{"engagementMetricsDate":"2019-04-02","playerId":1,"target1":1.5,"target2":"2",'
            '"target3":null},{"playerId":"2","target4":7}]')
    rows = [(20190401, good), (20190401, good), (20190402, '{"playerId":3}'),
            (20190403, '[{"playerId":4'), (20190404, '[]'), (20190405, None),
            (20190406, '[{"playerId":5,"target1":0.25}]', '[]')]
    dump = PackedDump(packed_rows(spark, rows))
    got = sorted(dump.engagement().collect(), key=lambda r: (r.dailyDataDate, r.playerId))
    assert [(r.dailyDataDate, r.playerId) for r in got] == [
        (dt.date(2019, 4, 1), 1), (dt.date(2019, 4, 1), 2), (dt.date(2019, 4, 6), 5)]
    first = got[0]
    assert first.engagementMetricsDate == dt.date(2019, 4, 2)
    assert (first.target1, first.target2, first.target3, first.target4) == (1.5, 2.0, None, None)
    assert got[1].target4 == 7.0
    bad = sorted((r.item, r.ref) for r in invalid_cells(dump.packed).collect())
    assert bad == [("nextDayPlayerEngagement", 20190402), ("nextDayPlayerEngagement", 20190403)]


def test_records_of_one_day_in_several_rows(spark):
    rows = [(20200101, '[{"playerId":1}]', None, '[{"playerId":1,"teamId":10}]'),
            (20200101, '[{"playerId":2}]', None, '[{"playerId":2,"teamId":"11"}]')]
    dump = PackedDump(packed_rows(spark, rows))
    assert dump.engagement().count() == 2
    assert sorted((r.playerId, r.teamId) for r in dump.rosters().collect()) == [(1, 10), (2, 11)]


def test_standings_loose_numbers(spark):
    cell = ('[{"teamId":1,"divisionRank":"2","leagueRank":3,"wildCardRank":null,'
            '"pct":".519","streakCode":"W3"},{"teamId":2,"divisionRank":"x","pct":0.5}]')
    dump = PackedDump(packed_rows(spark, [(20210501, None, None, None, None, None, cell)]))
    got = {r.teamId: r for r in dump.standings().collect()}
    assert (got[1].divisionRank, got[1].leagueRank, got[1].wildCardRank) == (2, 3, None)
    assert abs(got[1].pct - 0.519) < 1e-12 and got[1].streakCode == "W3"
    assert got[2].divisionRank is None and got[2].pct == 0.5


def test_team_box_scores_suffix(spark):
    cell = '[{"home":1,"teamId":5,"gamePk":9,"runsScored":4,"hits":8,"plateAppearances":35}]'
    dump = PackedDump(packed_rows(spark, [(20210501, None, None, None, None, cell)]))
    row = dump.team_box_scores().collect()[0]
    assert (row.gamePk, row.teamId, row.home, row.runsScoredTeam, row.hitsTeam,
            row.runsPitchingTeam) == (9, 5, 1, 4, 8, None)


def test_json_arrays_are_judged_strictly_and_keep_every_element(spark):
    # Made-up cells: (text, valid, player ids read from it).
    cells = [('\n\t[{"playerId":1}]\r\n', True, [1]), ('[{"playerId":1},5]', True, [1, None]),
             ('[{"playerId":1}] junk', False, []), ('[{"playerId":1}]]', False, []), ("[1,2]", True, [None, None]),
             ('["x"]', True, [None]), ("[]", True, []), ('{"playerId":1}', False, []), ('[{"playerId":1}', False, []),
             ("", False, []), ("null", False, []), ('[{"playerId":1}],"v":[2]', False, [])]
    dump = packed_rows(spark, [(20200101 + i, text) for i, (text, _, _) in enumerate(cells)])
    bad = {r.ref for r in invalid_cells(dump).collect()}
    assert bad == {20200101 + i for i, (_, valid, _) in enumerate(cells) if not valid}
    got = {}
    for r in PackedDump(dump).engagement().collect():
        got.setdefault(r.dailyDataDate.day - 1, []).append(r.playerId)
    assert got == {i: ids for i, (_, _, ids) in enumerate(cells) if ids}


def test_awards_values(spark):
    cell = ('[{"awardId":"MVP","awardName":"Most valuable","awardDate":"2021-11-18","awardSeason":"2021",'
            '"playerId":7,"playerName":"A B"},{"awardId":"X"}]')
    dump = PackedDump(packed_rows(spark, [(20211118, *[None] * 6, cell)]))
    day = dt.date(2021, 11, 18)
    assert sorted(map(tuple, dump.awards().collect())) == [
        (day, "MVP", "Most valuable", day, 2021, 7, "A B"), (day, "X", None, None, None, None, None)]


def test_every_column_of_the_dump(spark, scratch):
    # Made-up dump: an undeclared column, fields that change type or only case, a repeated row, bad and odd cells.
    games = '[{"pk": 1, "a b": null, "on": true}, {"pk": "2", "PK": 3, "list": [1, "x"], "of": {"x": 1.5}}, 7]'
    rows = [(20210501, games, '[{"n": 1}]'), (20210501, games, '[{"n": 1}]'), (20210502, "[]", '[{"n": 2.5}, {}]'),
            (20210503, '[{"pk": 1', None), (20210504, '[{"pk": 1}] x', '{"n": 1}')]
    tables = {"daily_packed": spark.createDataFrame(rows, "date long, games string, weather string")}
    found = jobs.unpack_daily_dump(spark, tables, scratch)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("games", "pk", 2, 2, "mixed"), ("games", "a b", 2, 0, None), ("games", "on", 2, 1, "boolean"),
        ("games", "PK", 2, 1, "number"), ("games", "list", 2, 1, "list"), ("games", "of", 2, 1, "object"),
        ("weather", "n", 3, 2, "number")], key=str)
    weather = spark.read.parquet(f"{scratch}/tables/weather")
    assert sorted(map(tuple, weather.collect()), key=str) == [
        (dt.date(2021, 5, 1), 1), (dt.date(2021, 5, 2), 2.5), (dt.date(2021, 5, 2), None)]
    table = spark.read.parquet(f"{scratch}/tables/games")
    assert {c.lower() for c in table.columns} == {"dailydatadate", "pk", "pk_2", "a b", "on", "list", "of"}
    assert sorted(r.of.x for r in table.where("of is not null").collect()) == [1.5]
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert sorted(map(tuple, rejects)) == [("games", 20210503), ("games", 20210504), ("weather", 20210504)]
