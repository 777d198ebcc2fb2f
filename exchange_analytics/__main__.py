"""Run one job from the command line.

    python -m exchange_analytics list
    python -m exchange_analytics <job> <tables_dir> [--out PATH] [--format parquet|csv|json] [--show N]

Jobs are the functions of ``exchange_analytics.plans`` taking
``(spark, tables_dir)``. With ``--out`` the result is written there;
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from exchange_analytics.plans import (
    activity,
    archive,
    churn,
    depth,
    export,
    facts,
    integrity,
    lake,
    quality,
    questions,
    spreads,
    valuation,
    warehouse,
)

MODULES = (
    questions, activity, facts, warehouse, integrity, valuation, spreads, depth, lake, archive, quality, export, churn
)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m exchange_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet (or <table>.csv) files")
    parser.add_argument("--out", help="write the result to this path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(f"{name}: {(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")

    from exchange_analytics.session import build_session

    spark = build_session(f"exchange_analytics {args.job}", master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
