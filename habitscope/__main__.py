"""Run one job from the command line.

    python -m habitscope platform_kpis /data/survey --show 20
    python -m habitscope platform_kpis /data/survey --output /data/out/platform_kpis
    python -m habitscope --list

Without ``--output`` the result is printed; with it the rows are written as JSON records into a
new committed version folder under that path. Session settings come from spark-submit or the
environment; when run directly a local session is started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from habitscope import jobs
from habitscope.session import local_session
from habitscope.sources import sinks


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m habitscope", description="Run one habitscope job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("path", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--output", help="write the result as JSON records under this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.job:
        print("\n".join(sorted(names)))
        return
    if args.job not in names or not args.path:
        parser.error(f"unknown job {args.job!r} or missing table folder")
    spark = SparkSession.getActiveSession() or local_session()
    result = names[args.job](spark, args.path)
    if args.output:
        target = sinks.new_version(args.output)
        sinks.write_records(result, target)
        sinks.mark(spark, target)
        print(target)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
