"""Command line: ``python -m shoplens list`` or
``python -m shoplens run <job> <raw-table folder> [--target DIR] [--show N] [--out DIR]``."""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens.plans.catalog import JOBS
from shoplens.plans.publish import in_view_order
from shoplens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("source_dir", help="folder holding <table>.parquet for each raw table")
    run.add_argument("--target", help="target or state folder of writing jobs")
    run.add_argument("--as-of", help="report date (YYYY-MM-DD) of date-dependent jobs")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0

    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.target and "target_dir" in params:
        kwargs["target_dir"] = args.target
    if args.target and "state_dir" in params:
        kwargs["state_dir"] = args.target
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    spark = build_session()
    result = job(spark, args.source_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        in_view_order(args.job, result).show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
