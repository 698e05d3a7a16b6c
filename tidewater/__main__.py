"""Command line: ``python -m tidewater list`` or
``python -m tidewater run JOB DATA_DIR OUT_DIR [--master M] [--checkpoint-dir D]``.

``run`` reads the job's tables from DATA_DIR and writes its result to OUT_DIR as Parquet.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None,
                     help="shared folder for checkpoints and stream state (else spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    from tidewater.catalog import JOBS
    if args.command == "list":
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see 'python -m tidewater list'", file=sys.stderr)
        return 2
    from tidewater.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
