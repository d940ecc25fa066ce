"""Run any job by name from the command line.

    spark-submit assayline/plans/cli.py list
    spark-submit assayline/plans/cli.py run equipment_health <root> [--out <folder>] [--show N]

``run`` builds the job over the raw tables under ``root``; with ``--out`` the
result is stored there as Parquet (replacing it), otherwise the first rows are
shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from assayline.plans import jobs
from assayline.sources.files import replace_table


def available() -> dict:
    """Job name -> function of (spark, root), as defined in ``assayline.plans.jobs``."""
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "root"]
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Run a telemetry warehouse job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the raw tables as Parquet")
    run.add_argument("--out", help="store the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not storing")
    args = parser.parse_args(argv)
    table = available()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"assayline-{args.job}").getOrCreate()
    result = table[args.job](spark, args.root)
    if args.out:
        replace_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
