"""Run one warehouse job from the command line.

    python -m tripstar JOB DATA_DIR [--start HOUR --end HOUR] [--database NAME] [--out PATH] [--show N]

JOB is a function of ``tripstar.plans.jobs`` (``peak_hours``,
``load_star_schema``, ...); DATA_DIR holds ``trip_records.parquet``,
``landed_lines.parquet`` and ``zone_lookup.parquet``.  The load period runs
from one hour to another, both included (``2024-04-01T00``).  ``--database``
names the lasting warehouse that ``grow_warehouse`` adds to.  With ``--out`` the
result is written there as Parquet, replacing earlier output; otherwise the
first rows are printed.  The session comes from the usual Spark settings
(``spark-submit`` or ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from tripstar.operators.fact import Period
from tripstar.plans import jobs


def job_names() -> list[str]:
    """Jobs that take a session and an input folder."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripstar", description="Run one warehouse job.")
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="one of: " + ", ".join(job_names()))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--start", type=dt.datetime.fromisoformat, help="first hour of the load period")
    parser.add_argument("--end", type=dt.datetime.fromisoformat, help="last hour of the load period")
    parser.add_argument("--database", help="lasting warehouse to load into")
    args = parser.parse_args(argv)
    job, options = getattr(jobs, args.job), {}
    if args.start or args.end:
        if not (args.start and args.end):
            parser.error("give both --start and --end")
        if "period" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} has no load period")
        options["period"] = Period(args.start, args.end)
    if args.database:
        if "database" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} has no lasting warehouse")
        options["database"] = args.database
    spark = SparkSession.builder.appName(f"tripstar-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
