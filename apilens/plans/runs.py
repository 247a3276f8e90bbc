"""Scheduled runs: refresh the due reports, then grow the city dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apilens.operators import geo
from apilens.plans import geo_jobs
from apilens.plans.catalog import REPORTS, Inputs
from apilens.plans.publish import publish_reports
from apilens.plans.schedule import StampStore, due_reports
from apilens.sinks.dimension import GeoDimension
from apilens.sources.tables import Tables


def due_report_names(tables: Tables, stamps: StampStore, now: dt.datetime) -> list[str]:
    """Published reports that are due at ``now``; names the catalog lacks are
    skipped. The schedule has one row per report, so the list is small."""
    due = due_reports(tables.report_intervals(), stamps.read(), now).where(F.col("due"))
    return sorted(r.report for r in due.select("report").collect() if r.report in REPORTS)


def refresh_reports(
    tables: Tables, stamps: StampStore, reports_root: str, now: dt.datetime
) -> DataFrame:
    """Publish every due report, then save their stamps as ``now``.

    Stamps are saved only after all due reports are published; a run that
    stops part way saves none, so the next run redoes its reports. Stamps of
    reports not refreshed stay as they were.
    """
    names = due_report_names(tables, stamps, now)
    inputs = Inputs(tables.request_logs(), tables.tasks(), tables.buckets())
    published = publish_reports(tables.spark, inputs, names, reports_root)
    result = published.collect()
    if names:
        stamps.save(names, now)
    return tables.spark.createDataFrame(result, "report string, rows bigint")


def scheduled_run(
    tables: Tables,
    stamps: StampStore,
    reports_root: str,
    geo_store: GeoDimension,
    now: dt.datetime,
    websites: DataFrame | Iterable[str] | None = None,
    resolver: Callable[[str], str | None] | None = None,
) -> DataFrame:
    """One run end to end: refresh the due reports, then enrich the city
    dimension from sessions. Returns (step, name, rows): one row per published
    report and one for the cities added.

    ``websites`` are the ids of the sites whose sessions count (default: the
    geo-enabled ones), and ``resolver`` looks a city up (default: the table of
    recorded replies).
    """
    spark: SparkSession = tables.spark
    refreshed = refresh_reports(tables, stamps, reports_root, now).collect()
    added = geo_jobs.enrich_geo_into(
        geo_store, tables.sessions(), tables.websites() if websites is None else websites,
        replies=None if resolver else tables.geocode_replies(), resolver=resolver,
    )
    rows = [("refresh", r.report, r.rows) for r in refreshed] + [("enrich_geo", "geo_data", added)]
    return spark.createDataFrame(rows, "step string, name string, rows bigint")


def journaled_run(
    tables: Tables,
    stamps: StampStore,
    reports_root: str,
    geo_store: GeoDimension,
    now: dt.datetime,
    websites: Iterable[str],
    resolver: Callable[[str], str | None],
) -> DataFrame:
    """A scheduled run that tells what became of every report and every city.

    Returns (step, name, outcome, rows). A 'refresh' row per schedule entry:
    'invalid' (not a report name), 'fresh' (not due), 'refreshed' (with its
    row count) or 'unknown' (due, but no such report). A 'lookup' row per city
    that the dimension lacked: 'ok', 'no_match' or 'error'. Cities are looked
    up once each, and a failed lookup does not stop the others.
    """
    spark: SparkSession = tables.spark
    before = stamps.read()
    due = due_reports(tables.report_intervals(), before, now).select("report", "due")
    # One small row per scheduled report; read before the run saves new stamps.
    was_due = dict(due.collect())
    scheduled = [r.report for r in tables.report_intervals().select("report").distinct().collect()]
    refreshed = dict(refresh_reports(tables, stamps, reports_root, now).collect())

    def outcome(name: str) -> str:
        if name not in was_due:
            return "invalid"
        if not was_due[name]:
            return "fresh"
        return "refreshed" if name in refreshed else "unknown"

    rows = [("refresh", name, outcome(name), refreshed.get(name)) for name in scheduled]
    reports = spark.createDataFrame(rows, "step string, name string, outcome string, rows bigint")

    missing = geo.missing_cities(geo.candidate_cities(tables.sessions(), websites), geo_store.read())
    # Checkpointed, so that no city is looked up again when the rows are used twice.
    found = geo.parse_geocodes(geo.geocode_with(missing, resolver)).checkpoint(eager=True)
    geo_store.append_missing(geo.insert_missing_geo(found, geo_store.read()))
    lookups = found.select(F.lit("lookup"), "city", "outcome", F.lit(None).cast("long"))
    return reports.union(lookups)
