"""The wide table kept by month equals one built at once, whatever changed in between."""

import os

import pytest
from pyspark.sql import functions as F

from dugout import jobs
from dugout.catalog import read_table
from dugout.operators.sequences import chunk_positions, chunk_summaries, rows_since_flag_across
from dugout.sources.monthly import MonthlyTable


def checksum(df):
    columns = [F.col(c) for c in sorted(df.columns)]
    return df.select(F.xxhash64(*columns).cast("decimal(20,0)").alias("h")).agg(F.count("h"), F.sum("h")).first()


def test_count_runs_on_from_chunk_to_chunk(spark):
    played = "FFTTFFTF"
    rows = [(player, i // 3, i, flag == "T") for player in ("a", None) for i, flag in enumerate(played)]
    df = spark.createDataFrame(rows, "player string, part int, day int, played boolean")
    kept = chunk_positions(df, ["player"], ["part"], [F.col("day")], F.col("played"), "row", "last")
    parts = chunk_summaries(kept, ["player"], ["part"], "row", "last")
    got = rows_since_flag_across(kept, parts, ["player"], ["part"], "row", "last", "since").collect()
    for player in ("a", None):
        assert [r.since for r in sorted(got, key=lambda r: r.day) if r.player == player] == [1, 2, 0, 0, 1, 2, 0, 1]


@pytest.fixture(scope="module")
def inputs(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    return {name: read_table(spark, folder, name) for name in ("daily_packed", "seasons", "teams", "players")}


def test_only_changed_months_are_built_again(spark, inputs, scratch):
    days = sorted(r.date for r in inputs["daily_packed"].select("date").distinct().collect() if r.date)
    missing = [days[len(days) // 2], days[-1]]  # a day in the middle comes late, as does the newest
    target = f"{scratch}/wide"
    first = {**inputs, "daily_packed": inputs["daily_packed"].where(~F.col("date").isin(missing))}
    assert checksum(jobs.refresh_engagement_wide(spark, first, target)) == checksum(jobs.engagement_wide(spark, first))
    before = MonthlyTable(spark, target).months

    full = checksum(jobs.engagement_wide(spark, inputs))
    assert checksum(jobs.refresh_engagement_wide(spark, inputs, target)) == full
    after = MonthlyTable(spark, target).months
    changed = {m for m in after if after[m] != before.get(m)}
    assert changed == {f"{d // 10000}-{d // 100 % 100:02}" for d in missing}

    # Repeated rows change nothing.
    twice = {**inputs, "daily_packed": inputs["daily_packed"].unionByName(inputs["daily_packed"])}
    assert checksum(jobs.refresh_engagement_wide(spark, twice, target)) == full
    assert MonthlyTable(spark, target).months == after


def test_months_that_left_the_input_are_gone(spark, inputs, scratch):
    target = f"{scratch}/wide"
    jobs.refresh_engagement_wide(spark, inputs, target)
    none = {**inputs, "daily_packed": inputs["daily_packed"].where("date < 0")}
    assert jobs.refresh_engagement_wide(spark, none, target).count() == 0
    assert jobs.refresh_engagement_wide(spark, inputs, target).count() > 0


def test_a_late_game_changes_the_count_in_later_months(spark, inputs, scratch):
    # A made-up player, who has played on one day or on none.
    def dump(played):
        rows = [{"date": day, "nextDayPlayerEngagement": '[{"playerId":1,"target1":1.0}]',
                 "playerBoxScores": '[{"playerId":1,"teamId":10,"gamePk":5}]' if day == played else None}
                for day in (20210130, 20210131, 20210201, 20210228, 20210301)]
        schema = inputs["daily_packed"].schema
        return {**inputs, "daily_packed": spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)}

    def counts(df):
        return [r.daysSinceLastGame for r in df.orderBy("date").collect()]

    target = f"{scratch}/wide"
    assert counts(jobs.refresh_engagement_wide(spark, dump(None), target)) == [1, 2, 3, 4, 5]
    before = MonthlyTable(spark, target).months
    for _ in range(2):  # the second time nothing has changed
        assert counts(jobs.refresh_engagement_wide(spark, dump(20210131), target)) == [1, 0, 1, 2, 3]
    after = MonthlyTable(spark, target).months
    assert {m for m in after if after[m] != before[m]} == {"2021-01"}
    assert counts(jobs.refresh_engagement_wide(spark, dump(20210201), target)) == [1, 2, 0, 1, 2]
