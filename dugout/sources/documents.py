"""Raw schedule documents and game-feed fetches.

Both arrive as rows holding one JSON document in a text column.  Documents
that are not one complete JSON object are left out and reported; the fields of
the others are parsed once with a declared schema.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.json_text import is_json
from dugout.sources.files import scan_document_lines, scan_raw_documents

# Numbers are read as text and converted later, so that "12" is as good as 12.
SIDE_DDL = ("struct<team: struct<id: string, name: string>, "
            "leagueRecord: struct<wins: string, losses: string, pct: string>, "
            "score: string, isWinner: string>")

GAME_DDL = (
    "struct<gamePk: string, gameType: string, season: string, seasonDisplay: string, "
    "officialDate: string, gameDate: string, "
    "status: struct<abstractGameState: string, detailedState: string>, "
    f"teams: struct<home: {SIDE_DDL}, away: {SIDE_DDL}>, "
    "venue: struct<id: string, name: string>, doubleHeader: string, gamedayType: string, "
    "tiebreaker: string, gameNumber: string, dayNight: string, scheduledInnings: string, "
    "linescore: struct<currentInningOrdinal: string>>"
)

WPA_VALUE_DDL = ("struct<homeTeamWinProbability: string, awayTeamWinProbability: string, "
                 "homeTeamWinProbabilityAdded: string, hwp: string, awp: string, "
                 "atBatIndex: string>")

SCHEDULE_DDL = (
    f"struct<schedule: struct<dates: array<struct<date: string, totalGames: string, "
    f"games: array<{GAME_DDL}>>>>, totalGames: string, "
    f"wpa: array<struct<gamePk: string, wpaValues: array<{WPA_VALUE_DDL}>>>>"
)

FEED_DDL = (
    "struct<scoreboard: struct<gamePk: string, status: string>, "
    "boxscore: struct<teams: struct<away: struct<team: struct<id: string, name: string>>>>, "
    # A value that is no list is read as NULL.
    "away_lineup: array<string>, home_lineup: array<string>, away_pitcher_lineup: array<string>, "
    "home_pitcher_lineup: array<string>, gameDate: string, venue_name: string, "
    "weather: struct<condition: string>, error: string>"
)

LINEUP_COLUMNS = ("away_lineup", "home_lineup", "away_pitcher_lineup", "home_pitcher_lineup")

# Text the feed service returns for a game key it does not know.
INVALID_GAME_KEY_ERROR = "Invalid Game PK."

# A day in a path: .../2021/5/1.json, .../2021/05/01/<key>.json or .../year=2021/month=5/day=1/...
DAY_IN_PATH = r"(?:^|/)(?:year=)?(\d{4})/(?:month=)?(\d{1,2})/(?:day=)?(\d{1,2})(?:\.json$|/[^/]+$)"


def object_keys(body: Column) -> Column:
    """Top-level keys of a JSON object; NULL for malformed text or any non-object."""
    return F.when(is_json_object(body), F.json_object_keys(body))


def is_json_object(body: Column) -> Column:
    return is_json(body, "{")


def request_date_from_path(path: Column) -> Column:
    """The request date in a document's path, NULL where it has none."""
    part = [F.regexp_extract(path, DAY_IN_PATH, i) for i in (1, 2, 3)]
    text = F.when(part[0] != "", F.concat_ws("-", *part))
    return F.call_function("try_to_date", text, F.lit("y-M-d"))


def load_document_trees(spark: SparkSession, root: str, first_year: int | None = None,
                        last_year: int | None = None) -> DataFrame:
    """The documents of the trees ``schedules`` and ``games`` below ``root``, one row each.

    Either layout may be used: a ``.json`` file for each document, in folders
    ``Y/M/D`` (schedules: ``Y/M/D.json``), or text files with a document on
    each line in folders ``year=/month=/day=``.  Other files are ignored.

    ``tree``, ``path`` (from the tree's folder on), ``date`` (from the path),
    ``gamePk`` (a game file's name), ``body`` as it stands, ``valid`` (whether
    it is one JSON object) and ``modified``, the file's time.  Invalid
    documents keep their row.  Years outside the given bounds are not read.
    """
    files = scan_raw_documents(spark, root, "*.json")
    lines = scan_document_lines(spark, root)
    documents = files.unionByName(lines)
    # File paths are percent-encoded, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    folder = re.sub(r"^\w+:(//[^/]*)?", "", root).rstrip("/")
    path = F.regexp_extract(F.get(F.split(path, rf"\Q{folder}/\E", 2), F.lit(1)), "^((?:schedules|games)/.*)$", 1)
    documents = documents.select(path.alias("path"), "modified", "body").where("path <> ''")
    date = request_date_from_path(F.col("path"))
    if first_year is not None:
        documents = documents.where(F.year(date) >= first_year)
    if last_year is not None:
        documents = documents.where(F.year(date) <= last_year)
    key = F.when(F.col("path").startswith("games/"),
                 F.regexp_extract("path", r"/(\d+)\.json$", 1).try_cast("bigint"))
    return documents.select(
        F.substring_index("path", "/", 1).alias("tree"), "path", date.alias("date"), key.alias("gamePk"),
        "body", is_json_object(F.col("body")).alias("valid"), "modified")


def as_schedule_docs(documents: DataFrame) -> DataFrame:
    """Loaded schedule documents with the columns of the ``schedule_docs`` table."""
    return documents.where(F.col("tree") == "schedules").select(
        F.xxhash64("path", "body").alias("doc_id"), "path",
        F.col("modified").cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("http_status"), "body")


def as_game_feeds(documents: DataFrame) -> DataFrame:
    """Loaded game feeds with the columns of the ``game_feeds`` table."""
    return documents.where(F.col("tree") == "games").select(
        F.col("gamePk").alias("game_pk"), F.col("date").alias("request_date"), F.col("path").alias("object_key"),
        F.col("modified").cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("http_status"),
        F.lit(None).cast("string").alias("fetch_error"), "body")


def parsed_schedules(docs: DataFrame) -> DataFrame:
    """Valid schedule documents with their request date, parsed document and ``ex`` marker."""
    keys = object_keys(F.col("body"))
    out = docs.select("doc_id", "path", "fetched_at", "body", keys.alias("_keys"))
    out = out.where(F.col("_keys").isNotNull())
    return out.select(
        "doc_id", "path", "fetched_at",
        request_date_from_path(F.col("path")).alias("request_date"),
        F.array_contains("_keys", "ex").alias("has_ex"),
        F.from_json("body", SCHEDULE_DDL).alias("doc"))


def rejected_schedules(docs: DataFrame) -> DataFrame:
    """Schedule documents whose body is not a complete JSON object."""
    return docs.where(~is_json_object(F.col("body"))).select(
        "doc_id", "path", "fetched_at", F.lit("body is not a valid JSON object").alias("reason"))


def schedule_games(parsed: DataFrame) -> Column:
    """Array of (date, game) for every ``schedule.dates[].games[]`` element."""
    dates = F.coalesce(F.col("doc.schedule.dates"), F.array())
    return F.flatten(F.transform(
        dates,
        lambda d: F.transform(F.coalesce(d["games"], F.array()),
                              lambda g: F.struct(d["date"].alias("date"), g.alias("g")))))


def usable_feeds(feeds: DataFrame) -> DataFrame:
    """Stored feeds: status 200 and a JSON object body without an ``error`` field."""
    keys = object_keys(F.col("body"))
    return (feeds.where(F.col("http_status") == 200)
            .withColumn("_keys", keys)
            .where(F.col("_keys").isNotNull() & ~F.array_contains("_keys", "error"))
            .drop("_keys"))
