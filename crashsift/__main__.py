"""Command line: run one job over a data folder and print or save its result.

    python -m crashsift list
    python -m crashsift run search_hot_make_front /data/release [--out result.parquet] [--master local[8]]
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashsift")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet instead of printing it")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    from crashsift.jobs.registry import JOBS

    if args.command == "list":
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    from crashsift.session import build_session

    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
