"""Physical plan checks: no Python row evaluation, no single-key windows over fact rows."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from dugout import jobs
from dugout.plans import analyses, features


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(scope="module")
def study(spark, tables_root):
    return jobs.EngagementStudy(spark, os.path.join(tables_root, "sf0.001"))


def window_specs(text: str) -> list[str]:
    return [line for line in text.splitlines() if "windowspecdefinition(" in line]


def test_panel_plan_is_jvm_only_and_chunked(study):
    assert "Window" not in plan_text(study.panel())
    text = plan_text(study.panel_with_rest())
    assert not any(op in text for op in PYTHON_OPERATORS)
    # Only the per-chunk summary windows remain after the checkpoint; each is
    # ordered by the chunk, never a whole player history ordered by date.
    specs = window_specs(text)
    assert specs and all("_chunk" in spec for spec in specs)


def test_row_windows_partition_by_entity_and_chunk(spark):
    from dugout.operators.sequences import position_scan

    df = spark.createDataFrame([(1, t, t % 3 == 0) for t in range(20)], "e int, t int, f boolean")
    scanned = position_scan(df, ["e"], [F.col("t")], F.floor(F.col("t") / 5), flag=F.col("f"),
                            materialize=False)
    specs = window_specs(plan_text(scanned))
    row_specs = [s for s in specs if "row_number" in s or "lag(" in s]
    assert row_specs
    for spec in row_specs:
        partition = spec.split("windowspecdefinition(", 1)[1]
        assert re.match(r"e#\d+, _chunk#\d+", partition), spec


@pytest.mark.parametrize("name", ["engagement_decay", "distribution_summary",
                                  "team_top_concentration", "demographic_profiles"])
def test_analysis_plans_have_no_python(study, name):
    fn = getattr(analyses, name)
    panel = study.panel_with_rest()
    args = {"engagement_decay": (panel,), "distribution_summary": (panel, study.players),
            "team_top_concentration": (panel, study.players, study.teams),
            "demographic_profiles": (panel, study.players)}[name]
    text = plan_text(fn(*args))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_queries_parse_only_the_cells_they_use(study):
    text = plan_text(study.dump.awards())
    parsed = [line for line in text.splitlines() if "from_json" in line]
    assert parsed and all("awards" in line for line in parsed)
    assert not any("games" in line or "playerBoxScores" in line for line in parsed)


def test_wide_rows_are_shuffled_once_for_all_their_facts(spark, tables_root):
    s = jobs.EngagementStudy(spark, os.path.join(tables_root, "sf0.001"))
    s.seasons, s.players, s.teams = (F.broadcast(df) for df in (s.seasons, s.players, s.teams))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        text = plan_text(features.wide_table(s.panel(), s.players, s.teams, s.dump.rosters(), s.day_stats(), s.team_days(),
                                             s.standings()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", text)
    assert sum("target1" in columns for columns in shuffled) == 1
