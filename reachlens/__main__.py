"""Command line: run one job over a folder of stored tables.

    python -m reachlens list
    python -m reachlens run fb_post_summary --tables /data/tables --out /data/out/fb_post_summary
"""

from __future__ import annotations

import argparse
import sys

from reachlens.catalog import JOBS
from reachlens.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="reachlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet; print it otherwise")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master) if args.master else build_session()
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
