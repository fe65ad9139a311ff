"""Streams and keyed merges: restarts and re-applied batches neither lose nor repeat rows."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from dugout import jobs
from dugout.catalog import read_table
from dugout.plans import ingest
from sql_compare import assert_same_rows


def split_into_files(df, folder, name, parts, order_col):
    """Write ``df`` as ``parts`` separate Parquet files named like the source table."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        sub = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(sub)
        paths.append(sub)
    return paths


def stage_file(src_folder, dest_folder, name):
    """Move the single Parquet file of ``src_folder`` into ``dest_folder`` as ``name``."""
    part = [f for f in os.listdir(src_folder) if f.endswith(".parquet")][0]
    os.makedirs(dest_folder, exist_ok=True)
    os.rename(os.path.join(src_folder, part), os.path.join(dest_folder, name))


def test_streams_read_tables_of_one_or_many_files(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    for name in ("schedule_docs", "game_feeds"):
        read_table(spark, folder, name).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.stream_fetch_outcome_counts, jobs.stream_schedule_flatten, jobs.stream_latest_game_status):
        one, many = ([tuple(r) for r in job(spark, tables).collect()] for tables in (folder, scratch))
        assert one
        assert_same_rows(one, many)


def test_versions_of_a_feed_in_two_months_meet(spark, scratch):
    rows = [(1, dt.date(2021, month, 28), "games/2021/04/28/1.json", dt.datetime(2021, month, 28), 200, None,
             f'{{"v": {month}}}') for month in (4, 5)]
    ddl = ("game_pk bigint, request_date date, object_key string, fetched_at timestamp_ntz, http_status int, "
           "fetch_error string, body string")
    for row in rows:
        latest = jobs.merge_game_feeds(spark, spark.createDataFrame([row], ddl), scratch).collect()
    assert [(r.request_date.month, r.versions) for r in latest] == [(5, 2)]


def test_daily_engagement_merge_is_batch_invariant(spark, tables_root, scratch):
    packed = read_table(spark, os.path.join(tables_root, "odd"), "daily_packed")
    first = packed.where(F.col("date") < 20200101)
    second = packed.where(F.col("date") >= 20200101)
    split = os.path.join(scratch, "split")
    jobs.merge_daily_engagement(spark, second, split)
    jobs.merge_daily_engagement(spark, first, split)
    again = jobs.merge_daily_engagement(spark, first, split)
    whole = jobs.merge_daily_engagement(spark, packed, os.path.join(scratch, "whole"))
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in whole.collect()])
    keys = whole.groupBy("dailyDataDate", "playerId").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_feed_merge_is_batch_invariant(spark, tables_root, scratch):
    feeds = read_table(spark, os.path.join(tables_root, "odd"), "game_feeds")
    early = feeds.where(F.col("fetched_at") < "2019-06-01")
    late = feeds.where(F.col("fetched_at") >= "2019-06-01")
    split = os.path.join(scratch, "split")
    jobs.merge_game_feeds(spark, late, split)
    jobs.merge_game_feeds(spark, early, split)
    again = jobs.merge_game_feeds(spark, late, split)
    whole = ingest.latest_game_feeds(ingest.feed_versions(feeds))
    assert_same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in whole.collect()])
