"""Command line: run a load job or write a report.

    spark-submit orderflow/__main__.py incremental --landed DIR --store PATH --run-log PATH \\
        --day 2026-12-20 --salt "$SALT"
    spark-submit orderflow/__main__.py backfill --landed DIR --store PATH --run-log PATH \\
        --quarantine PATH --today 2026-12-20 --lookback 15 --failed-day 2026-12-11 --salt "$SALT"
    spark-submit orderflow/__main__.py repair --landed DIR --store PATH --run-log PATH --today 2026-12-20 --salt "$SALT"
    spark-submit orderflow/__main__.py load-feed --landed DIR --store PATH --run-log PATH --quarantine PATH --salt "$SALT"
    spark-submit orderflow/__main__.py dedup --store PATH
    spark-submit orderflow/__main__.py compact --store PATH --target-mb 128
    spark-submit orderflow/__main__.py erase --store PATH --customers PATH
    spark-submit orderflow/__main__.py report daily_channel_revenue --landed DIR --out PATH

The session comes from ``spark-submit`` (ship the package with ``--py-files``),
or is a local one when run as ``python -m orderflow``; jobs that stage data use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderflow.jobs import audits, catalog, feeds, orders, reports, store
from orderflow.plans import feed, maintenance
from orderflow.plans import loads as L
from orderflow.plans.feed_load import load_order_feed
from orderflow.sources.tables import Tables

REPORT_MODULES = (orders, catalog, store, reports, feeds, audits)


def _landed(spark: SparkSession, folder: str) -> L.Landed:
    t = Tables(spark, folder)
    return L.Landed(t.order_headers, t.link_responses, t.order_entries, t.payment_transactions,
                    t.payment_entries, t.consignments, t.products)


def incomplete_days(spark: SparkSession, folder: str, today: dt.date, lookback: int) -> set[dt.date]:
    """Business days of the look-back window whose order feed is incomplete."""
    in_window = F.col("order_date").between(F.lit(today - dt.timedelta(days=lookback)),
                                            F.lit(today - dt.timedelta(days=1)))
    found = feed.failed_days(Tables(spark, folder).feed_responses).where(in_window)
    return {r.order_date for r in found.select("order_date").collect()}


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    """Command-line arguments of the jobs."""
    p = argparse.ArgumentParser(prog="orderflow", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    inc = sub.add_parser("incremental", help="append the day's new orders to the store")
    inc.add_argument("--landed", required=True)
    inc.add_argument("--store", required=True)
    inc.add_argument("--run-log", required=True)
    inc.add_argument("--day", required=True, type=_day)
    inc.add_argument("--salt", required=True)

    back = sub.add_parser("backfill", help="rebuild the look-back window of the store")
    back.add_argument("--landed", required=True)
    back.add_argument("--store", required=True)
    back.add_argument("--run-log", required=True)
    back.add_argument("--quarantine", required=True)
    back.add_argument("--today", required=True, type=_day)
    back.add_argument("--lookback", type=int, default=15)
    back.add_argument("--failed-day", action="append", type=_day, default=[],
                      help="a day to keep as stored, besides those whose feed is incomplete")
    back.add_argument("--salt", required=True)

    repair = sub.add_parser("repair", help="rebuild the window's missing or changed orders")
    repair.add_argument("--landed", required=True)
    repair.add_argument("--store", required=True)
    repair.add_argument("--run-log", required=True)
    repair.add_argument("--today", required=True, type=_day)
    repair.add_argument("--lookback", type=int, default=15)
    repair.add_argument("--salt", required=True)

    raw = sub.add_parser("load-feed", help="load completely fetched orders of the raw feed")
    raw.add_argument("--landed", required=True)
    raw.add_argument("--store", required=True)
    raw.add_argument("--run-log", required=True)
    raw.add_argument("--quarantine", required=True)
    raw.add_argument("--salt", required=True)

    dedup = sub.add_parser("dedup", help="remove repeated order lines from the store")
    dedup.add_argument("--store", required=True)

    compact = sub.add_parser("compact", help="merge the small files of the store's days")
    compact.add_argument("--store", required=True)
    compact.add_argument("--target-mb", type=int, default=128)

    erase = sub.add_parser("erase", help="erase customers from the store")
    erase.add_argument("--store", required=True)
    erase.add_argument("--customers", required=True, help="Parquet with the tax-id digests in a column cpf")

    rep = sub.add_parser("report", help="run a packaged entry point and write it as Parquet")
    rep.add_argument("name")
    rep.add_argument("--landed", required=True)
    rep.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the exit status."""
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"orderflow-{args.command}").getOrCreate()
    now = dt.datetime.now()
    if args.command == "incremental":
        n = L.incremental_load(spark, _landed(spark, args.landed), args.store, args.run_log,
                               args.day, args.salt, now)
        print(f"appended {n} rows")
    elif args.command == "backfill":
        failed = incomplete_days(spark, args.landed, args.today, args.lookback) | set(args.failed_day)
        n = L.backfill_load(spark, _landed(spark, args.landed), args.store, args.run_log, args.quarantine,
                            args.today, args.lookback, failed, args.salt, now)
        print(f"rebuilt {n} rows")
    elif args.command == "repair":
        n = L.repair_changed_orders(spark, _landed(spark, args.landed), args.store, args.run_log, args.today,
                                    args.lookback, args.salt, now)
        print(f"rebuilt {n} orders")
    elif args.command == "load-feed":
        t = Tables(spark, args.landed)
        n = load_order_feed(spark, t.feed_responses, t.products, args.store, args.run_log, args.quarantine, args.salt, now)
        print(f"appended {n} rows")
    elif args.command == "dedup":
        print(f"removed {L.dedup_store(spark, args.store)} rows")
    elif args.command == "compact":
        print(f"rewrote {len(maintenance.compact_store(spark, args.store, args.target_mb << 20))} days")
    elif args.command == "erase":
        print(f"rewrote {len(maintenance.erase_customers(spark, args.store, spark.read.parquet(args.customers)))} days")
    else:
        job = next((getattr(m, args.name) for m in REPORT_MODULES if hasattr(m, args.name)), None)
        if job is None or not callable(job):
            print(f"unknown report {args.name}", file=sys.stderr)
            return 2
        job(spark, args.landed).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
