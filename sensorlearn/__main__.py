"""Run one job over a folder of tables and write its result.

    python -m sensorlearn window_sweep_study /data/tables /data/out/sweep
    python -m sensorlearn --list

The result is written as Parquet (or ``--format csv`` for a ``;``-separated
report with a header).  ``--master`` picks the Spark master when no cluster
session is configured.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import local_session
from .sources.sinks import CSV_OPTIONS


def job_names() -> list[str]:
    skip = {"table", "output_root"}
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sensorlearn", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default="*", help="cores for a local session (default: all)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in job_names():
        parser.print_usage(sys.stderr)
        return 2
    spark = local_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.options(**CSV_OPTIONS).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
