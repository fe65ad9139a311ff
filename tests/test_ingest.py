import datetime as dt
import json

from pyspark.sql import functions as F

from dugout.plans import ingest
from dugout.plans.feed_schema import game_feed_schema_changes

DOCS_DDL = "doc_id bigint, path string, fetched_at timestamp_ntz, http_status int, body string"
FEEDS_DDL = ("game_pk bigint, request_date date, object_key string, fetched_at timestamp_ntz, "
             "http_status int, fetch_error string, body string")
T0 = dt.datetime(2021, 5, 1, 6, 0, 0)


def game(pk, home=1, away=2):
    g = {"gameType": "R", "season": "2021", "status": {"abstractGameState": "Final"},
         "teams": {"home": {"team": {"id": home, "name": "H"}, "score": 3},
                   "away": {"team": {"id": away, "name": "A"}, "score": 1}}}
    if pk is not None:
        g["gamePk"] = pk
    return g


def doc(games, wpa=None, ex=False, date="2021-05-01"):
    body = {"schedule": {"dates": [{"date": date, "games": games}]}}
    if wpa is not None:
        body["wpa"] = wpa
    if ex:
        body["ex"] = None
    return json.dumps(body)


def wpa(pk, n):
    return {"gamePk": pk, "wpaValues": [{"hwp": 50.0, "atBatIndex": i} for i in range(n)]}


def docs_df(spark, bodies):
    rows = [(i + 1, f"schedules/c0/2021/5/{i + 1}.json", T0, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, DOCS_DDL)


def test_flatten_full_outer_per_document(spark):
    bodies = [
        doc([game(10), game(11)], [wpa(10, 3)]),          # 3 + 1 rows
        doc([], [wpa(20, 2)]),                            # wpa only: 2 rows, no game columns
        doc([game(30)], [wpa(30, 4)], ex=True),           # ex: wpa ignored, 1 row
        doc([game(10)]),                                  # same game in another document
        doc([game(None)], [{"gamePk": None, "wpaValues": [{"atBatIndex": 0}]}]),
        '{"schedule": {"dates": [',                        # truncated, made up
    ]
    flat = ingest.flatten_schedules(docs_df(spark, bodies)).collect()
    by_doc = {}
    for r in flat:
        by_doc.setdefault(r.doc_id, []).append(r)
    assert len(by_doc[1]) == 4 and sum(1 for r in by_doc[1] if r.atBatIndex is None) == 1
    assert all(r.home_team_name is None and r.gamePk == 20 for r in by_doc[2]) and len(by_doc[2]) == 2
    assert len(by_doc[3]) == 1 and by_doc[3][0].atBatIndex is None
    assert len(by_doc[4]) == 1 and by_doc[4][0].atBatIndex is None
    assert len(by_doc[5]) == 2 and 6 not in by_doc
    assert by_doc[1][0].date == "2021-05-01" and by_doc[1][0].home_score == 3


def test_game_index_numbering(spark):
    bodies = [doc([game(5), game(0), game(None), game(4999000000), game(4999000000)]),
              doc([game(5)]), "not json"]
    index = ingest.game_index(docs_df(spark, bodies)).orderBy("SerialNumber").collect()
    assert [r.SerialNumber for r in index] == [1, 2, 3, 4]
    assert [(r.Date, r.GamePk) for r in index] == [
        (dt.date(2021, 5, 1), 5), (dt.date(2021, 5, 1), 4999000000),
        (dt.date(2021, 5, 1), 4999000000), (dt.date(2021, 5, 2), 5)]


def feeds_df(spark, rows):
    full = [(1, dt.date(2021, 5, 1), f"games/2021/05/01/{i}.json", T0 + dt.timedelta(hours=i),
             s, e, b) for i, (s, e, b) in enumerate(rows)]
    return spark.createDataFrame(full, FEEDS_DDL)


def test_classify_fetches(spark):
    rows = [(200, None, '{"scoreboard": {"gamePk": 1}}'), (200, None, '{"error": "Invalid Game PK."}'),
            (500, None, None), (None, "read timed out", None), (200, None, '{"scoreboard"'),
            (200, None, None), (404, None, '{"error": "Invalid Game PK."}'),
            (200, None, '{"error": "Invalid Game PK."} trailing')]
    got = [r.outcome for r in ingest.classify_game_fetches(feeds_df(spark, rows)).collect()]
    assert got == ["stored", "invalid", "failed", "exception", "stored", "stored", "failed", "stored"]


def test_clean_feeds_and_lineups(spark):
    body = {"scoreboard": {"gamePk": 7}, "boxscore": {"teams": {"away": {"team": {"id": 3, "name": "A"}}}},
            "home_team_data": "{}", "away_lineup": [11, 12], "home_lineup": "TBD",
            "away_pitcher_lineup": [], "gameDate": "2021-05-01", "weather": {"condition": "Clear"}}
    rows = [(200, None, json.dumps(body)), (200, None, json.dumps({"error": "x"})),
            (200, None, json.dumps({"venue_name": "P"}))]
    clean = ingest.clean_game_feeds(feeds_df(spark, rows))
    got = clean.orderBy("object_key").collect()
    assert len(got) == 2
    assert (got[0].gamePk, got[0].team_id, got[0].team_name) == (7, 3, "A")
    assert got[0].away_lineup == [11, 12] and got[0].home_lineup == [] and got[0].home_pitcher_lineup == []
    assert got[0].weather_condition == "Clear" and got[1].gamePk is None and got[1].venue_name == "P"
    entries = ingest.game_lineup_entries(clean).collect()
    first = [r for r in entries if r.gamePk == 7]
    assert sorted((r.lineup, r.slot, r.playerId) for r in first if r.slot) == [
        ("away_lineup", 1, 11), ("away_lineup", 2, 12)]
    assert sum(1 for r in first if r.slot is None) == 3
    assert len(entries) == 2 + 3 + 4


def test_latest_versions(spark):
    rows = [(200, None, '{"v": 1}'), (200, None, '{"v": 2}')]
    feeds = feeds_df(spark, rows).withColumn("object_key", F.lit("games/2021/05/01/1.json"))
    feeds = feeds.unionByName(feeds)
    latest = ingest.latest_game_feeds(ingest.feed_versions(feeds)).collect()
    assert len(latest) == 1 and latest[0].versions == 2 and latest[0].body == '{"v": 2}'


def test_latest_schedule_documents(spark):
    rows = [(1, "p", T0, 200, "a"), (2, "p", T0, 200, "b"), (3, "q", T0, 200, "c")]
    got = {r.path: r for r in ingest.latest_schedule_documents(
        spark.createDataFrame(rows, DOCS_DDL)).collect()}
    assert (got["p"].doc_id, got["p"].copies, got["q"].copies) == (2, 2, 1)


def test_lineups_keep_every_element(spark):
    # Made-up lineups: (value, ids read from it).
    values = [('["12",5]', [12, 5]), ("[12.0,5]", [12, 5]), ('[1,"x",3]', [1, None, 3]), ("[]", []), ("7", []),
              ('"TBD"', []), ("null", []), ('{"a":1}', [])]
    rows = [(200, None, f'{{"home_lineup": {value}}}') for value, _ in values]
    got = ingest.clean_game_feeds(feeds_df(spark, rows)).orderBy("object_key").collect()
    assert [r.home_lineup for r in got] == [ids for _, ids in values]


def test_numbers_written_as_text_count(spark):
    bodies = [doc([game("10")], [{"gamePk": 10, "wpaValues": [{"hwp": "50.5", "atBatIndex": "3"}]}])]
    (row,) = ingest.flatten_schedules(docs_df(spark, bodies)).collect()
    assert (row.gamePk, row.home_score, row.hwp, row.atBatIndex) == (10, 3, 50.5, 3)
    assert [r.GamePk for r in ingest.game_index(docs_df(spark, bodies)).collect()] == [10]


def test_text_that_looks_like_a_list_is_none(spark):
    body = '{"away_lineup": "[1, 2]", "home_lineup": [1, "2", "x"], "home_pitcher_lineup": {"a": [1]}}'  # made up
    feeds = spark.createDataFrame([("games/1.json", 1, 200, body)], "object_key string, game_pk long, http_status int, body string")
    (row,) = ingest.clean_game_feeds(feeds.selectExpr("*", "timestamp_ntz'2021-05-01' fetched_at", "date'2021-05-01' request_date")).collect()
    assert [row.away_lineup, row.home_lineup, row.home_pitcher_lineup, row.away_pitcher_lineup] == [[], [1, 2, None], [], []]


def test_feed_schema_changes_by_month(spark):
    # Made-up feeds: a month without any, a field that changes type, one that vanishes, mixed lists, nulls and bad bodies.
    feeds = [("2021-01-05", '{"a": 1, "b": {"c": null, "d": [1, 2]}}'), ("2021-01-05", '{"a": 1, "b": {"c": null, "d": [1, 2]}}'),
             ("2021-03-01", '{"a": "1", "b": {"d": ["x", {"e": true}]}}'), ("2021-03-02", '{"a": 2, "b": {"d": [3]}}'),
             ("2021-03-02", '{"error": "Invalid Game PK."}'), ("2021-03-02", '{"a": '), ("2021-04-01", '{"a": 2}')]
    table = spark.createDataFrame(feeds, "day string, body string").selectExpr(
        "date(day) request_date", "200 http_status", "body")
    got = {(r.month.month, r.path): (r.before, r.now) for r in game_feed_schema_changes(table).collect()}
    assert got == {
        (3, "a"): (["number"], ["number", "text"]), (3, "b.d[]"): (["number"], ["number", "object", "text"]),
        (3, "b.d[].e"): ([], ["boolean"]), (4, "a"): (["number", "text"], ["number"]), (4, "b"): (["object"], []),
        (4, "b.d"): (["list"], []), (4, "b.d[]"): (["number", "object", "text"], []), (4, "b.d[].e"): (["boolean"], [])}
    assert game_feed_schema_changes(table.where("false")).count() == 0
