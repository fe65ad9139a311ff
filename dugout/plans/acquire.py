"""Acquisition: request schedule documents and game feeds, land the answers, and find what to request next.

Answers come from a remote service or from a record of what it answered.  Every
one is added to a log (Parquet, by month of the request date) before anything
else reads it, and then the landed documents of those months are brought up to
date: the newest successful answer for each path, whichever run fetched it.  A
failed request never replaces an earlier document.  The landed tables have the
same columns as the ``schedule_docs`` and ``game_feeds`` inputs, so the
ingestion jobs run on them unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.columns import month_bucket
from dugout.operators.asof import as_of_join
from dugout.plans import ingest
from dugout.plans.ingest import fetch_outcome
from dugout.session import checkpoint_root
from dugout.sources import fetch as fetching
from dugout.sources.documents import object_keys
from dugout.sources.files import path_exists, write_raw_documents_by_date

# A schedule document's copies made before the games lag behind the feeds.
EARLY_STATE = "Preview"


def _log(answers: DataFrame, path: str, date_col: str) -> DataFrame:
    """Add ``answers`` to the log at ``path``; return all logged answers of their months.

    Answers that the log already holds, equal in all columns, are not added again.
    """
    d, spark = F.col(date_col), answers.sparkSession
    answers = answers.withColumn("year", F.year(d)).withColumn("month", F.month(d))
    same = ["answer", date_col, "fetched_at"]
    # Stored first: each request is sent once, whatever is derived from its answer.
    answers = answers.withColumn("answer", F.xxhash64(*answers.columns)).dropDuplicates(same).checkpoint()
    months = answers.select("year", "month").distinct()
    new = answers
    if path_exists(spark, path):
        logged = spark.read.parquet(path).join(months, ["year", "month"], "left_semi").select(*same)
        new = answers.join(logged, same, "left_anti").select(answers.columns)
    new.write.mode("append").partitionBy("year", "month").parquet(path)
    return spark.read.parquet(path).join(months, ["year", "month"], "left_semi").drop("answer")


def _land_newest(successes: DataFrame, path: str, key: str) -> DataFrame:
    """Replace the months of ``successes`` at ``path`` by the newest row of each ``key``."""
    columns = [c for c in successes.columns if c != key]
    newest = F.max_by(F.struct(*columns), F.struct("fetched_at", "body")).alias("_n")
    (successes.groupBy(key).agg(newest).select(key, "_n.*").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))
    return successes.sparkSession.read.parquet(path).drop("year", "month")


def answered_well(status: Column, body: Column) -> Column:
    """Whether an answer is a document: status 200 and a JSON object with at least one key."""
    return F.coalesce((status == 200) & (F.size(object_keys(body)) > 0), F.lit(False))


def land_schedule_documents(answers: DataFrame, output: str) -> DataFrame:
    """Land answers of the schedule service: ``doc_id, circuit, date, fetched_at, http_status, fetch_error, body``.

    ``<output>/responses`` keeps every answer; ``<output>/raw`` each different
    document once, as text by date; ``<output>/documents`` the newest document
    of each circuit and day, shaped like the ``schedule_docs`` table.  Landing
    the same answers again changes nothing.
    """
    checkpoint_root(answers.sparkSession)
    log = _log(answers, f"{output}/responses", "date")
    landed = log.where(answered_well(F.col("http_status"), F.col("body"))).select(
        "doc_id", fetching.schedule_object_key("date", "circuit").alias("path"), "date", "fetched_at", "http_status",
        "body", "year", "month")
    write_raw_documents_by_date(landed, f"{output}/raw/schedules")
    return _land_newest(landed.drop("date"), f"{output}/documents", "path")


def recorded_schedule_answers(answers: DataFrame) -> DataFrame:
    """Recorded answers (the table ``schedule_answers``) as ``land_schedule_documents`` takes them."""
    return answers.select(F.col("answer_id").alias("doc_id"), "circuit", F.col("request_date").alias("date"),
                          F.col("answered_at").alias("fetched_at"), "http_status", "fetch_error", "body")


def fetch_schedule_documents(spark: SparkSession, start: dt.date, end: dt.date, url_template: str,
                             output: str, transport_factory: Callable = fetching.http_transport,
                             tasks: int | None = None, threads_per_task: int = 20) -> DataFrame:
    """Request one schedule document per day from ``start`` to ``end`` and land the answers."""
    dates = fetching.date_spine(spark, start, end)
    requests = fetching.schedule_requests(dates, url_template)
    answers = fetching.fetch(requests, "url", transport_factory, threads_per_task, tasks)
    return land_schedule_documents(answers.select(
        F.xxhash64("url", "fetched_at", "body").alias("doc_id"), F.lit(None).cast("string").alias("circuit"),
        "date", "fetched_at", "http_status", "fetch_error", "body"), output)


def missing_schedule_days(answers: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per circuit, the unbroken ranges of days from ``start`` to ``end`` for which no document was answered.

    ``circuit, first_day, last_day, days, asked``; ``asked`` counts the days for
    which there is an answer, though no good one.  The bounds are the first and
    last day asked for in all circuits unless given.

    Only days that were asked for are rows here: a range is what lies between
    two landed days, so the days never asked for needn't be generated.
    """
    bounds = answers.agg(F.min("request_date"), F.max("request_date")).first()
    start, end = start or bounds[0], end or bounds[1]
    if start is None or end is None or start > end:
        start, end = dt.date(2000, 1, 2), dt.date(2000, 1, 1)  # no day at all
    good = answered_well(F.col("http_status"), F.col("body"))
    days = (answers.where(F.col("request_date").between(F.lit(start), F.lit(end)))
            .groupBy("circuit", F.col("request_date").alias("day")).agg(F.max(good).alias("landed")))
    # The days around the period count as landed, also for circuits without an answer in it.
    edges = answers.select("circuit").distinct().select("circuit", F.explode(F.array(
        F.lit(start - dt.timedelta(1)), F.lit(end + dt.timedelta(1)))).alias("day"), F.lit(True).alias("landed"))
    in_order = Window.partitionBy("circuit").orderBy("day")
    gaps = (days.unionByName(edges).withColumn("_gap", F.count_if("landed").over(in_order))
            .groupBy("circuit", "_gap").agg(F.min("day").alias("day"), F.count_if(~F.col("landed")).alias("asked"))
            .withColumn("_next", F.lead("day").over(in_order)))
    return gaps.withColumn("days", (F.datediff("_next", "day") - 1).cast("bigint")).where("days > 0").select(
        "circuit", F.date_add("day", 1).alias("first_day"), F.date_sub("_next", 1).alias("last_day"), "days", "asked")


def fetch_game_feeds(spark: SparkSession, index: DataFrame, url_template: str, output: str,
                     transport_factory: Callable = fetching.http_transport,
                     tasks: int | None = None, threads_per_task: int = 20) -> DataFrame:
    """Request the feed of every game-index row and land the answers."""
    requests = fetching.game_requests(index, url_template)
    answers = fetching.fetch(requests, "url", transport_factory, threads_per_task, tasks)
    return land_game_feeds(answers.withColumn("object_key", fetching.game_object_key("request_date", "game_pk")), output)


def land_game_feeds(answers: DataFrame, output: str) -> DataFrame:
    """Land answers of the feed service, which have the columns of the ``game_feeds`` table.

    ``<output>/responses`` holds every answer with its outcome (stored, invalid,
    failed, exception), ``<output>/stored`` the newest stored feed of each
    object key.
    """
    checkpoint_root(answers.sparkSession)
    log = answers.select("game_pk", "request_date", "object_key", "fetched_at", "http_status", "fetch_error", "body",
                         fetch_outcome(F.col("http_status"), F.col("body")).alias("outcome"))
    landed = _log(log, f"{output}/responses", "request_date")
    return _land_newest(landed.where(F.col("outcome") == "stored").drop("outcome"), f"{output}/stored", "object_key")


def feed_schedule_states(feeds: DataFrame, docs: DataFrame) -> DataFrame:
    """Each landed feed with the state of its game that the schedule gave when it was fetched.

    ``object_key, game_pk, fetched_at, feed_state, known_state, known_since``;
    the last two are null if no schedule document listed the game by then.
    """
    states = ingest.game_observations(docs).select(
        F.col("gamePk").alias("game_pk"), F.col("fetched_at").alias("known_since"), "doc_id", "listing",
        F.col("game_state").alias("known_state"))
    landed = feeds.select("object_key", "game_pk", "fetched_at",
                          F.get_json_object("body", "$.scoreboard.status").alias("feed_state"))
    return as_of_join(landed, states.withColumn("_time", F.col("known_since")), ["game_pk"], "fetched_at", "_time",
                      ["doc_id", "listing", "known_state", "known_since"], month_bucket).drop("doc_id", "listing")


def stale_game_feeds(docs: DataFrame, feeds: DataFrame) -> DataFrame:
    """The games whose feed must be fetched: none has landed, or the game's state has changed since.

    ``gamePk, date, reason, game_state, seen_at, feed_state, landed_at``.
    ``reason`` is ``missing`` or ``changed``.  Games whose key the service calls
    invalid are not missing, and a null or early schedule state is no change.
    """
    observed = F.struct("date", "game_state", F.col("fetched_at").alias("seen_at"))
    games = (ingest.game_observations(docs).groupBy("gamePk")
             .agg(F.max_by(observed, F.struct("fetched_at", "doc_id", "listing")).alias("_g")).select("gamePk", "_g.*"))
    feed = F.struct(F.col("fetched_at").alias("landed_at"), "object_key",
                    F.get_json_object("body", "$.scoreboard.status").alias("feed_state"))
    landed = (ingest.latest_game_feeds(ingest.feed_versions(feeds)).groupBy(F.col("game_pk").alias("gamePk"))
              .agg(F.max(feed).alias("_f")).select("gamePk", "_f.landed_at", "_f.feed_state"))
    invalid = (ingest.classify_game_fetches(feeds).where("outcome = 'invalid'")
               .select(F.col("game_pk").alias("gamePk"), F.lit(True).alias("_invalid")).distinct())
    changed = ((F.col("seen_at") > F.col("landed_at")) & (F.col("game_state") != EARLY_STATE)
               & ~F.col("game_state").eqNullSafe(F.col("feed_state")))
    reason = (F.when(F.col("landed_at").isNull(), F.when(F.col("_invalid").isNull(), "missing")).when(changed, "changed"))
    return (games.join(landed, "gamePk", "left").join(invalid, "gamePk", "left").withColumn("reason", reason)
            .where("reason is not null")
            .select("gamePk", "date", "reason", "game_state", "seen_at", "feed_state", "landed_at"))
