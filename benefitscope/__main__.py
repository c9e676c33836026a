"""Run one job from the command line.

    python -m benefitscope district_kpis /data/landed                 # show the first rows
    python -m benefitscope district_kpis /data/landed --out /data/kpi # write Parquet
    python -m benefitscope --list                                     # list the jobs
"""

from __future__ import annotations

import argparse
import inspect
import sys

from benefitscope import jobs
from benefitscope.session import local_session

HELPERS = {"applicants", "district_lookup", "typed_installments", "typed_budgets", "audit_log_path"}


def available() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in HELPERS:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="benefitscope", description="Run a benefitscope job over landed tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if args.job not in found or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir")
    spark = local_session() if not _active() else _active()
    df = found[args.job](spark, args.base_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


if __name__ == "__main__":
    sys.exit(main())
