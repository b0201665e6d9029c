"""Run one job from the command line.

    python -m aidledger JOB FOLDER [--show N] [--out PATH] [--master URL] [--format F] [--current]

JOB is the name of a function in `aidledger.plans.reports` or
`aidledger.plans.upkeep`; FOLDER holds the stored tables as
`<table>.<format>` (parquet, json lines or csv).  The result is shown
(`--show`) or written as Parquet to `--out`.
"""

from __future__ import annotations

import argparse
import sys

from aidledger.plans import reports, upkeep
from aidledger.session import build_session
from aidledger.sources.catalog import CURRENT_CONF, INPUT_FORMAT_CONF


def _job(name: str):
    for module in (reports, upkeep):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aidledger", description="Run one aid-ledger job.")
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding <table>.<format> files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 to skip)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"], help="format of the stored tables")
    parser.add_argument("--current", action="store_true", help="work on the tables that earlier upkeep runs published")
    args = parser.parse_args(argv)

    settings = {INPUT_FORMAT_CONF: args.format, CURRENT_CONF: str(args.current).lower()}
    spark = build_session(app=f"aidledger-{args.job}", master=args.master, conf=settings)
    result = _job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
