"""Run one job from the command line.

    python -m quoteflow JOB TABLE_FOLDER [--out DIR] [--as-of INSTANT] [--rows N]

``JOB`` is the name of a job in ``quoteflow.plans.batch``, ``quoteflow.plans.jobs``
or ``quoteflow.streaming.jobs``.  A job that writes tables writes them under
``--out``; for any other job the result is written as Parquet to ``--out``
when given, and otherwise its first ``--rows`` rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from quoteflow.plans import batch, jobs
from quoteflow.streaming import jobs as streams

MODULES = (batch, jobs, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "base_dir"]:
                return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quoteflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--as-of", help="report instant, UTC, e.g. 2024-03-10T12:00:00; now by default")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    job = find_job(args.job)
    params = inspect.signature(job).parameters
    kwargs = {}
    if "as_of" in params:
        kwargs["as_of"] = args.as_of or dt.datetime.now(dt.timezone.utc)
    writes = "out_dir" in params
    if writes and args.out:
        kwargs["out_dir"] = args.out
    spark = SparkSession.builder.appName(f"quoteflow {args.job}").getOrCreate()
    result = job(spark, args.tables, **kwargs)
    if args.out and not writes:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
