"""Run one job from the command line.

    python -m tillbook <job> <base_dir> [--set NAME=VALUE ...] [--current] [--show N | --out PATH]

``--set`` gives a job's parameter a value ("none" for no value), as in ``--set year=2024``, and
``--current`` reads the tables with all changes that earlier runs committed.
``--out`` writes the result as Parquet to a path that must not exist yet; otherwise the
first rows are printed. ``python -m tillbook --list`` names every job.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable
from typing import get_args, get_type_hints

from tillbook.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def parameters(job: Callable, settings: list[str]) -> dict[str, object]:
    """The job's parameters named in ``settings`` (NAME=VALUE), in their declared types."""
    types = {name: kind for name, kind in get_type_hints(job).items() if name not in ("spark", "base_dir", "return")}
    values: dict[str, object] = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in types:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it takes: {', '.join(types) or 'none'}")
        kinds = get_args(types[name]) or (types[name],)
        if text.lower() == "none" and type(None) in kinds:
            values[name] = None
        else:
            values[name] = dt.date.fromisoformat(text) if dt.date in kinds else kinds[0](text)
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillbook", description="Run one tillbook job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--current", action="store_true", help="read the tables with all committed changes")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result here as Parquet (a new path)")
    parser.add_argument("--master", help="Spark master when no cluster session is configured")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.base_dir:
        parser.error("give a job name from --list and the tables folder")
    job = getattr(jobs, args.job)
    try:
        chosen = parameters(job, args.set)
    except ValueError as wrong:
        parser.error(str(wrong))

    from pyspark.sql import SparkSession

    from tillbook.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"tillbook-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set(jobs.CURRENT_CONF, str(args.current).lower())
    result = job(spark, args.base_dir, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
