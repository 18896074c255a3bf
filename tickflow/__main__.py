"""Run a tickflow job from the command line.

    python -m tickflow list
    python -m tickflow run max_price_requests /data/ticks --output /data/answers
    python -m tickflow run max_price /data/ticks --arg coin=ETH --arg start_date=2024-03-01 --show

The session comes from ``spark-submit`` settings (master, ``spark.checkpoint.dir``
and so on).  ``--output`` writes the result as Parquet to a new folder;
``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickflow.jobs import curated, landing, notifications, quotes, stream, streams
from tickflow.session import build_session

JOB_MODULES = (landing, notifications, stream, streams, curated, quotes)


def available_jobs() -> dict:
    """Every public function of the job modules taking ``(spark, data_dir, ...)``."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE", help="a job parameter")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", action="store_true", help="print the first rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:28s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `list`")
    params = dict(item.split("=", 1) for item in args.arg)
    if isinstance(params.get("coins"), str):
        params["coins"] = params["coins"].split(",")
    spark = build_session()
    result = jobs[args.job](spark, args.data_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
