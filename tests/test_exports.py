"""Exports of the ingestion jobs read back to the rows the jobs return."""

import glob
import json
import os

from pyspark.sql import functions as F

from dugout import jobs
from dugout.catalog import read_table
from dugout.sources.documents import rejected_schedules


def test_flattened_schedules_csv_round_trip(spark, tables_root, scratch):
    tables = os.path.join(tables_root, "sf0.001")
    out = os.path.join(scratch, "flat")
    flat = jobs.flatten_schedules(spark, tables, out)
    back = spark.read.option("header", True).option("escape", '"').csv(f"{out}/csv")
    assert back.count() == flat.count()
    days = glob.glob(f"{out}/csv/year=*/month=*/day=*")
    assert len(days) > 0
    assert len(days) == back.select("year", "month", "day").distinct().count()
    got = sorted((int(r.doc_id), r.gamePk and int(r.gamePk), r.atBatIndex and int(r.atBatIndex))
                 for r in back.select("doc_id", "gamePk", "atBatIndex").collect())
    want = sorted((r.doc_id, r.gamePk, r.atBatIndex)
                  for r in flat.select("doc_id", "gamePk", "atBatIndex").collect())
    assert got == want
    docs = read_table(spark, tables, "schedule_docs")
    assert spark.read.parquet(f"{out}/rejects").count() == rejected_schedules(docs).count()


def test_clean_feeds_csv_writes_na_and_json_lists(spark, tables_root, scratch):
    tables = os.path.join(tables_root, "sf0.001")
    out = os.path.join(scratch, "clean")
    clean = jobs.clean_game_feeds(spark, tables, out)
    back = spark.read.option("header", True).option("escape", '"').csv(f"{out}/csv")
    assert back.count() == clean.count()
    assert back.where(F.col("team_name").isNull()).count() == 0
    nulls = clean.where(F.col("weather_condition").isNull()).count()
    assert back.where(F.col("weather_condition") == "N/A").count() == nulls
    lineups = [json.loads(r.away_lineup) for r in back.select("away_lineup").collect()]
    assert all(isinstance(v, list) for v in lineups)
    assert sorted(len(v) for v in lineups) == sorted(
        len(r.away_lineup) for r in clean.select("away_lineup").collect())


def test_game_index_single_file(spark, tables_root, scratch):
    tables = os.path.join(tables_root, "sf0.001")
    out = os.path.join(scratch, "index")
    index = jobs.build_game_index(spark, tables, out)
    with open(f"{out}/game_index.csv") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "SerialNumber,Date,GamePk"
    assert len(lines) - 1 == index.count()
    serials = [int(line.split(",")[0]) for line in lines[1:]]
    assert sorted(serials) == list(range(1, len(serials) + 1))


def test_writing_jobs_run_twice_on_one_folder(spark, tables_root, scratch):
    first, second = (os.path.join(tables_root, name) for name in ("odd", "sf0.001"))
    for job, rejects in ((jobs.flatten_schedules, "rejects"), (jobs.build_game_index, "rejects"),
                         (jobs.unpack_engagement, "rejects"), (jobs.quarantine_bad_inputs, "")):
        out, alone = (os.path.join(scratch, job.__name__, x) for x in ("twice", "once"))
        job(spark, first, out)
        job(spark, second, out)
        job(spark, second, alone)
        counts = [spark.read.parquet(os.path.join(x, rejects)).count() for x in (out, alone)]
        assert counts[0] == counts[1]
