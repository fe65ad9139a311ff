"""Ingestion of schedule documents and game feeds.

Everything here is a per-row projection or a keyed aggregation:

* the per-document full outer join of games and win probabilities runs inside
  each row with higher-order functions, so it needs no shuffle;
* the game index is numbered with one range-partitioned sort and a prefix sum
  over per-partition counts (a table with one row per partition), so no single
  task sees all rows;
* "latest version" tables are keyed aggregations with ``max_by`` that merge
  map-side, so a hot key is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.functions.columns import to_double, to_long
from dugout.operators.numbering import serial_numbers
from dugout.sources.documents import (
    FEED_DDL, INVALID_GAME_KEY_ERROR, LINEUP_COLUMNS, is_json_object,
    parsed_schedules, schedule_games, usable_feeds,
)
from dugout.sources.packed import invalid_cells

# --- schedules ------------------------------------------------------------------

FLAT_SCHEDULE_COLUMNS = (
    "doc_id", "gamePk", "date", "season", "home_team_name", "away_team_name", "home_score",
    "away_score", "venue_name", "game_state", "current_inning", "official_date", "game_type",
    "double_header", "gameday_type", "tiebreaker", "game_number", "season_display", "day_night",
    "scheduled_innings", "home_team_wins", "home_team_losses", "away_team_wins",
    "away_team_losses", "venue_id", "home_team_id", "away_team_id",
    "home_team_win_probability", "away_team_win_probability",
    "home_team_win_probability_added", "hwp", "awp", "atBatIndex",
)


def _game_fields(a: Column) -> list[Column]:
    """The flat game columns of a (date, game) element; all NULL for a NULL element."""
    g = a["g"]
    home, away = g["teams"]["home"], g["teams"]["away"]
    return [
        to_long(g["gamePk"]).alias("a_gamePk"), a["date"].alias("date"), g["season"].alias("season"),
        home["team"]["name"].alias("home_team_name"), away["team"]["name"].alias("away_team_name"),
        to_long(home["score"]).alias("home_score"), to_long(away["score"]).alias("away_score"),
        g["venue"]["name"].alias("venue_name"),
        g["status"]["abstractGameState"].alias("game_state"),
        g["linescore"]["currentInningOrdinal"].alias("current_inning"),
        g["officialDate"].alias("official_date"), g["gameType"].alias("game_type"),
        g["doubleHeader"].alias("double_header"), g["gamedayType"].alias("gameday_type"),
        g["tiebreaker"].alias("tiebreaker"), to_long(g["gameNumber"]).alias("game_number"),
        g["seasonDisplay"].alias("season_display"), g["dayNight"].alias("day_night"),
        to_long(g["scheduledInnings"]).alias("scheduled_innings"),
        to_long(home["leagueRecord"]["wins"]).alias("home_team_wins"),
        to_long(home["leagueRecord"]["losses"]).alias("home_team_losses"),
        to_long(away["leagueRecord"]["wins"]).alias("away_team_wins"),
        to_long(away["leagueRecord"]["losses"]).alias("away_team_losses"),
        to_long(g["venue"]["id"]).alias("venue_id"), to_long(home["team"]["id"]).alias("home_team_id"),
        to_long(away["team"]["id"]).alias("away_team_id"),
    ]


def flatten_schedules(docs: DataFrame) -> DataFrame:
    """One row per game and at-bat win probability, full outer joined inside each document.

    Side A is ``schedule.dates[].games[]``; side B is ``wpa[].wpaValues[]`` unless
    the document has a top-level ``ex`` key.  A game without win probabilities
    keeps one row with NULL probability columns, and win probabilities of a
    game the document does not list keep NULL game columns.  Keys compare with
    SQL equality, so a NULL ``gamePk`` matches nothing.
    """
    parsed = parsed_schedules(docs)
    wpa = F.when(F.col("has_ex"), F.array()).otherwise(F.coalesce(F.col("doc.wpa"), F.array()))
    # Games meet their entry of win probabilities first; only then are at-bats expanded.
    entries = F.transform(wpa, lambda w: F.struct(
        to_long(w["gamePk"]).alias("pk"), F.coalesce(w["wpaValues"], F.array()).alias("values")))
    rows = parsed.select("doc_id", "request_date", schedule_games(parsed).alias("_a"),
                         F.filter(entries, lambda w: F.size(w["values"]) > 0).alias("_b"))
    no_game = F.lit(None).cast(rows.schema["_a"].dataType.elementType.simpleString())
    no_value = F.lit(None).cast(rows.schema["_b"].dataType.elementType["values"].dataType.elementType.simpleString())

    def same_game(a: Column, b: Column) -> Column:
        return F.coalesce(b["pk"] == to_long(a["g"]["gamePk"]), F.lit(False))

    games = F.transform(F.col("_a"), lambda a: F.struct(
        a.alias("a"), F.lit(None).cast("bigint").alias("pk"),
        F.flatten(F.transform(F.filter(F.col("_b"), lambda b: same_game(a, b)),
                              lambda b: b["values"])).alias("values")))
    others = F.transform(
        F.filter(F.col("_b"), lambda b: ~F.exists(F.col("_a"), lambda a: same_game(a, b))),
        lambda b: F.struct(no_game.alias("a"), b["pk"].alias("pk"), b["values"].alias("values")))
    pairs = rows.select("doc_id", "request_date", F.inline(F.concat(games, others)))
    pairs = pairs.select("doc_id", "request_date", "a", "pk", F.explode(
        F.when(F.size("values") > 0, F.col("values")).otherwise(F.array(no_value))).alias("v"))
    v = F.col("v")
    flat = pairs.select(
        "doc_id", "request_date", *_game_fields(F.col("a")), F.col("pk").alias("b_gamePk"),
        to_double(v["homeTeamWinProbability"]).alias("home_team_win_probability"),
        to_double(v["awayTeamWinProbability"]).alias("away_team_win_probability"),
        to_double(v["homeTeamWinProbabilityAdded"]).alias("home_team_win_probability_added"),
        to_double(v["hwp"]).alias("hwp"), to_double(v["awp"]).alias("awp"),
        to_long(v["atBatIndex"]).alias("atBatIndex"))
    flat = flat.withColumn("gamePk", F.coalesce(F.col("a_gamePk"), F.col("b_gamePk")))
    return flat.select(*FLAT_SCHEDULE_COLUMNS, "request_date")


def game_keys(docs: DataFrame) -> DataFrame:
    """(Date, GamePk, doc_id, listing) for every listed game with a non-zero key.

    ``listing`` is the game's position in its document.  Nothing is de-duplicated.
    """
    parsed = parsed_schedules(docs)
    games = parsed.select("doc_id", F.col("request_date").alias("Date"),
                          F.posexplode(schedule_games(parsed)).alias("listing", "_a"))
    pk = to_long(F.col("_a")["g"]["gamePk"])
    return games.where(pk.isNotNull() & (pk != 0)).select("Date", pk.alias("GamePk"), "doc_id",
                                                          "listing")


def game_index(docs: DataFrame) -> DataFrame:
    """SerialNumber, Date, GamePk for every scheduled game, numbered by (Date, GamePk, doc_id)."""
    keys = game_keys(docs)
    # The listing position makes every sort key unique, so even a key listed
    # many times in one document spreads over the range partitions.
    numbered = serial_numbers(keys, [F.col("Date").asc_nulls_last(), F.col("GamePk").asc(),
                                     F.col("doc_id").asc(), F.col("listing").asc()],
                              "SerialNumber")
    return numbered.select("SerialNumber", "Date", "GamePk")


def game_observations(docs: DataFrame) -> DataFrame:
    """Every listed game with a non-zero key, stamped with its document's fetch time.

    ``listing`` is the game's position in its document.
    """
    parsed = parsed_schedules(docs)
    games = parsed.select("doc_id", "fetched_at",
                          F.posexplode(schedule_games(parsed)).alias("listing", "_a"))
    g = F.col("_a")["g"]
    pk = to_long(g["gamePk"])
    return games.where(pk.isNotNull() & (pk != 0)).select(
        pk.alias("gamePk"), F.col("_a")["date"].alias("date"),
        g["status"]["abstractGameState"].alias("game_state"),
        g["status"]["detailedState"].alias("detailed_state"),
        to_long(g["teams"]["home"]["score"]).alias("home_score"),
        to_long(g["teams"]["away"]["score"]).alias("away_score"),
        "fetched_at", "doc_id", "listing")


def latest_schedule_documents(docs: DataFrame) -> DataFrame:
    """Per path: the copy with the greatest fetched_at (then doc_id), and the number of copies."""
    latest = F.max_by(F.struct("doc_id", "fetched_at", "body"), F.struct("fetched_at", "doc_id"))
    out = docs.groupBy("path").agg(latest.alias("_l"), F.count(F.lit(1)).alias("copies"))
    return out.select("path", "_l.doc_id", "_l.fetched_at", "_l.body",
                      F.col("copies").cast("bigint"))


# --- game feeds --------------------------------------------------------------------


def fetch_outcome(status: Column, body: Column) -> Column:
    """How the fetcher reports a game-feed request: exception, failed, invalid or stored."""
    error = F.when(is_json_object(body), F.get_json_object(body, "$.error"))
    return (F.when(status.isNull(), F.lit("exception"))
            .when(status != 200, F.lit("failed"))
            .when(F.coalesce(error == F.lit(INVALID_GAME_KEY_ERROR), F.lit(False)), F.lit("invalid"))
            .otherwise(F.lit("stored")))


def classify_game_fetches(feeds: DataFrame) -> DataFrame:
    return feeds.select("game_pk", "request_date", "fetched_at", "http_status",
                        fetch_outcome(F.col("http_status"), F.col("body")).alias("outcome"))


def lineup_list(ids: Column) -> Column:
    """A lineup's player ids as numbers; [] where the feed has no list.

    Ids may be numbers or text; an element that is neither stays as NULL.
    """
    return F.coalesce(F.transform(ids, to_long), F.array().cast("array<bigint>"))


CLEAN_FEED_COLUMNS = ("object_key", "fetched_at", "gamePk", "team_id", "team_name",
                      *LINEUP_COLUMNS, "game_date", "venue_name", "weather_condition")


def clean_game_feeds(feeds: DataFrame) -> DataFrame:
    """One clean row per stored feed: game key, away team, pass-through fields, lineup lists."""
    stored = usable_feeds(feeds)
    parsed = stored.select("object_key", "fetched_at", "request_date",
                           F.from_json("body", FEED_DDL).alias("f"))
    f = F.col("f")
    away = f["boxscore"]["teams"]["away"]["team"]
    return parsed.select(
        "object_key", "fetched_at",
        to_long(f["scoreboard"]["gamePk"]).alias("gamePk"),
        to_long(away["id"]).alias("team_id"), away["name"].alias("team_name"),
        *[lineup_list(f[c]).alias(c) for c in LINEUP_COLUMNS],
        f["gameDate"].alias("game_date"), f["venue_name"].alias("venue_name"),
        f["weather"]["condition"].alias("weather_condition"),
        "request_date")


def game_lineup_entries(clean: DataFrame) -> DataFrame:
    """One row per listed player and lineup; an empty list gives one row with NULL slot and player."""
    lists = F.array(*[F.struct(F.lit(c).alias("lineup"), F.col(c).alias("ids")) for c in LINEUP_COLUMNS])
    per_list = clean.select("object_key", "fetched_at", "gamePk", F.inline(lists))
    entries = per_list.select("object_key", "fetched_at", "gamePk", "lineup",
                              F.posexplode_outer("ids").alias("_pos", "playerId"))
    return entries.select("object_key", "fetched_at", "gamePk", "lineup",
                          (F.col("_pos") + 1).cast("int").alias("slot"), "playerId")


LEDGER_COLUMNS = ("object_key", "game_pk", "request_date", "fetched_at", "http_status",
                  "fetch_error", "body")


def feed_versions(feeds: DataFrame) -> DataFrame:
    """The distinct stored versions of each game feed (the ledger behind latest_game_feeds)."""
    return usable_feeds(feeds).select(*LEDGER_COLUMNS).dropDuplicates()


def latest_game_feeds(versions: DataFrame) -> DataFrame:
    """Per object key: the newest version (ties: body sorting last) and the number of versions."""
    # Remaining ties (same time and body) go to the greater game key, then date.
    newest = F.max_by(F.struct("game_pk", "request_date", "fetched_at", "body"),
                      F.struct("fetched_at", "body", "game_pk", "request_date"))
    out = versions.groupBy("object_key").agg(newest.alias("_l"),
                                             F.count(F.lit(1)).alias("versions"))
    return out.select("object_key", "_l.game_pk", "_l.request_date", "_l.fetched_at", "_l.body",
                      F.col("versions").cast("bigint"))


# --- rejects -------------------------------------------------------------------------


def quarantine_bad_inputs(docs: DataFrame, feeds: DataFrame, packed: DataFrame) -> DataFrame:
    """Every unreadable schedule document, stored feed body and packed cell, one row each."""
    bad_docs = docs.where(~is_json_object(F.col("body"))).select(
        F.lit("schedule_docs").alias("source"), F.col("path").alias("item"),
        F.col("doc_id").cast("bigint").alias("ref"))
    bad_feeds = feeds.where((F.col("http_status") == 200) & F.col("body").isNotNull()
                            & ~is_json_object(F.col("body"))).select(
        F.lit("game_feeds").alias("source"), F.col("object_key").alias("item"),
        F.lit(None).cast("bigint").alias("ref"))
    bad_cells = invalid_cells(packed).select(
        F.lit("daily_packed").alias("source"), "item", F.col("ref").cast("bigint").alias("ref"))
    return bad_docs.unionByName(bad_feeds).unionByName(bad_cells)
