"""Command line: run the library's jobs on a folder of input tables.

    python -m apilens publish  --tables DIR --reports DIR [--names a,b,...]
    python -m apilens refresh  --tables DIR --reports DIR --stamps DIR [--now ISO]
    python -m apilens enrich   --tables DIR --geo DIR [--by-day]
    python -m apilens run      --tables DIR --reports DIR --stamps DIR --geo DIR [--now ISO]
    python -m apilens show     --tables DIR --report NAME

``--tables`` holds ``<table>.parquet`` for each input. ``--stamps`` and
``--geo`` are stores the jobs keep; on first use they are started from the
``last_refresh`` and ``geo_data`` tables. The session must name a shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from apilens.plans import geo_jobs, reports, runs
from apilens.plans.catalog import REPORTS, Inputs
from apilens.plans.publish import publish_reports
from apilens.plans.schedule import StampStore
from apilens.sinks.dimension import GeoDimension
from apilens.sources.tables import Tables


def _stamps(spark, tables, root):
    store = StampStore(spark, root)
    if store.table.current() is None:
        store.create(tables.last_refresh())
    return store


def _geo(spark, tables, root):
    store = GeoDimension(spark, root)
    if not store.exists():
        store.create(tables.geo_data())
    return store


def main(argv=None):
    parser = argparse.ArgumentParser(
        prog="apilens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("command", choices=["publish", "refresh", "enrich", "run", "show"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--reports")
    parser.add_argument("--stamps")
    parser.add_argument("--geo")
    parser.add_argument("--names")
    parser.add_argument("--report")
    parser.add_argument("--now")
    parser.add_argument("--by-day", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"apilens-{args.command}").getOrCreate()
    tables = Tables(spark, args.tables)
    now = dt.datetime.fromisoformat(args.now) if args.now else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    if args.command == "publish":
        names = args.names.split(",") if args.names else list(REPORTS)
        inputs = Inputs(tables.request_logs(), tables.tasks(), tables.buckets())
        publish_reports(spark, inputs, names, args.reports).show(len(names), truncate=False)
    elif args.command == "refresh":
        stamps = _stamps(spark, tables, args.stamps)
        runs.refresh_reports(tables, stamps, args.reports, now).show(100, truncate=False)
    elif args.command == "enrich":
        store = _geo(spark, tables, args.geo)
        if args.by_day:
            days = geo_jobs.enrich_geo_by_day(
                store, tables.sessions(), tables.websites(), replies=tables.geocode_replies()
            )
            print(f"days processed: {len(days)}, cities added: {sum(n for _, n in days)}")
        else:
            added = geo_jobs.enrich_geo_into(
                store, tables.sessions(), tables.websites(), replies=tables.geocode_replies()
            )
            print(f"cities added: {added}")
    elif args.command == "run":
        stamps = _stamps(spark, tables, args.stamps)
        store = _geo(spark, tables, args.geo)
        runs.scheduled_run(tables, stamps, args.reports, store, now).show(100, truncate=False)
    elif args.command == "show":
        fn = getattr(reports, args.report, None) or getattr(geo_jobs, args.report, None)
        if fn is None:
            parser.error(f"unknown report {args.report}")
        fn(spark, args.tables).show(50, truncate=False)


if __name__ == "__main__":
    main()
