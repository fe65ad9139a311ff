"""Run one job from the command line and save its result as Parquet.

    python -m dugout engagement_decay <tables_dir> <output_dir>
    python -m dugout --csv engagement_decay <csv_dir> <output_dir>
    python -m dugout --list

Spark settings (master, memory, ``spark.checkpoint.dir``) come from the
usual ``spark-submit`` options or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dugout import jobs
from dugout.catalog import load_csv_catalog
from dugout.session import build_session


def job_names() -> list[str]:
    """Public functions of ``dugout.jobs`` that take ``(spark, tables)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dugout", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of the input Parquet tables")
    parser.add_argument("output", nargs="?", help="folder for the result (must not exist)")
    parser.add_argument("--csv", action="store_true", help="the tables are headed CSV files")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir or not args.output:
        parser.error("give a job from --list, a tables folder and an output folder")
    spark = build_session(app_name=f"dugout-{args.job}")
    tables = load_csv_catalog(spark, args.tables_dir) if args.csv else args.tables_dir
    result = getattr(jobs, args.job)(spark, tables)
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
