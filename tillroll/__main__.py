"""Command line: run the warehouse jobs against a landing folder.

    python -m tillroll full-refresh --landing DIR --warehouse DIR [--database NAME] [--buckets N]
    python -m tillroll daily-run --day YYYY-MM-DD --source URL --landing DIR --warehouse DIR [--database NAME]

Each prints the row counts of the tables it wrote, one ``table<TAB>rows`` line each.
``full-refresh`` exits with status 1 when a data check fails; the check
report is then in the warehouse's ``quality_report`` table.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.operators.quality import QualityCheckFailed
from tillroll.plans import jobs
from tillroll.session import build_session
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import landing


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    commands = parser.add_subparsers(dest="command", required=True)

    def common(sub):
        sub.add_argument("--landing", required=True, help="landing folder of daily CSV files")
        sub.add_argument("--warehouse", required=True, help="folder holding the warehouse tables")
        sub.add_argument("--database", default="tillroll", help="catalog database of the tables")

    refresh = commands.add_parser("full-refresh", help="reload every landed file and rebuild the warehouse")
    common(refresh)
    refresh.add_argument("--buckets", type=int, default=None, help="buckets of the landing table")
    daily = commands.add_parser("daily-run", help="fetch one day's files, then do a full refresh")
    common(daily)
    daily.add_argument("--day", required=True, help="day to fetch, YYYY-MM-DD")
    daily.add_argument("--source", required=True, help="base URL of the daily files (http, https or file)")
    daily.add_argument("--retries", type=int, default=2)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark=None) -> int:
    args = parse_args(argv)
    spark = spark or build_session(args.master)
    warehouse = Warehouse(spark, args.warehouse, args.database)
    try:
        if args.command == "full-refresh":
            listing = landing.list_landing_folder(spark, args.landing)
            raw = landing.read_landing_folder(spark, args.landing, listing)
            counts = jobs.full_refresh(warehouse, raw, listing, args.buckets)
        else:
            counts = jobs.daily_run(warehouse, args.day, args.source, args.landing, retries=args.retries)
    except QualityCheckFailed as failure:
        for row in failure.report:
            if row["status"] != "pass":
                print(f"failed\t{row['check_name']}\t{row['failures']}", file=sys.stderr)
        return 1
    for table, rows in counts.items():
        print(f"{table}\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
