"""Run one planlens job from the command line.

    spark-submit planlens/__main__.py monthly_mart /data/planning --output /data/reports/monthly
    python -m planlens hierarchy_rollup /data/planning --show 20
    python -m planlens --list

The job's result is written as parquet to ``--output`` (which must not exist
yet: a run never replaces data it did not make) or printed with ``--show``.
The Spark session comes from the environment (spark-submit settings or a
local default).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from planlens.plans import jobs


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public jobs of ``planlens.plans.jobs``: functions of (spark, data_dir)."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="planlens", description="Run one planlens job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw <table>.parquet files")
    parser.add_argument("--output", help="write the result here as parquet (the path must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder, or --list")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.output and not args.show:
        parser.error("give --output, --show or both")
    spark = SparkSession.builder.appName(f"planlens {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
