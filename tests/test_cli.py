import os

import pandas as pd

from dugout.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "engagement_decay" in names and "flatten_schedules" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job_to_parquet(spark, tables_root, scratch):
    out = os.path.join(scratch, "decay")
    assert main(["rest_day_counts", os.path.join(tables_root, "sf0.001"), out]) == 0
    result = pd.read_parquet(out)
    assert list(result.columns) == ["daysSinceLastGame", "rows"]
    assert result.daysSinceLastGame.max() <= 10
