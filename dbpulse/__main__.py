"""Command line: run one job over a data folder and show or save its result.

    python -m dbpulse list
    python -m dbpulse workload_trend /data/telemetry [--out /data/out/workload_trend] [--rows 20]
"""

from __future__ import annotations

import argparse
import sys

from dbpulse import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dbpulse", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in jobs.__all__:
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs.__all__ or not args.data_dir:
        parser.error("give a job name from 'list' and a data folder")
    from dbpulse.session import build_session

    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
