"""Command line: run the daily refresh, or one job, over a landing folder.

    python -m ledgerline refresh --landing /data/landing --out /data/run --as-of 2024-05-02
    python -m ledgerline job price_ranking --landing /data/landing --show 20
"""

from __future__ import annotations

import argparse
import importlib

from ledgerline.session import local_session

JOB_MODULES = ["companies", "dimensions", "esg", "facts", "feeds", "forecast", "listings", "prices", "quality",
               "reports", "reviews", "statements", "zones"]


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"ledgerline.plans.{module}")
        if callable(getattr(mod, name, None)):
            return getattr(mod, name)
    mod = importlib.import_module("ledgerline.streaming.jobs")
    if callable(getattr(mod, name, None)):
        return getattr(mod, name)
    raise SystemExit(f"no job named {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="extract, transform, check and load, then publish")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--as-of", required=True)
    job = sub.add_parser("job", help="run one job and show its first rows")
    job.add_argument("name")
    job.add_argument("--landing", required=True)
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = local_session()
    if args.command == "refresh":
        from ledgerline.plans.zones import daily_run
        daily_run(spark, args.landing, args.out, as_of=args.as_of).show(truncate=False)
    else:
        find_job(args.name)(spark, args.landing).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
