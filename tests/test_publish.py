"""Versioned publishing, the schedule, and refresh stamps."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from apilens.operators import geo
from apilens.plans import runs
from apilens.plans.catalog import REPORTS, Inputs
from apilens.plans.publish import DuplicateKey, UnknownReport, publish_reports, read_published
from apilens.plans.schedule import StampStore, due_reports, parse_stamp
from apilens.plans.schedule_sql import due_reports_sql
from apilens.sinks.dimension import GeoDimension
from apilens.sinks.versioned import VersionedTable
from apilens.sources.tables import Tables
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows

NOW = dt.datetime(2025, 12, 31, 22, 30)


@pytest.fixture
def tables(spark):
    return Tables(spark, data_dir("sf0.001"))


def test_publish_all_and_read_back(spark, tables, scratch):
    inputs = Inputs(tables.request_logs(), tables.tasks(), tables.buckets())
    out = dict(publish_reports(spark, inputs, list(REPORTS), scratch).collect())
    assert set(out) == set(REPORTS)
    for name, report in REPORTS.items():
        expected = rows_of(report.build(inputs))
        assert out[name] == len(expected)
        assert rows_of(read_published(spark, scratch, name)) == expected


def test_unknown_name_publishes_nothing(spark, tables, scratch):
    inputs = Inputs(tables.request_logs(), tables.tasks(), tables.buckets())
    with pytest.raises(UnknownReport):
        publish_reports(spark, inputs, ["total_requests", "no_such_report"], scratch)
    assert read_published(spark, scratch, "total_requests") is None


def test_failed_write_keeps_previous_version(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"))
    table.write(spark.range(3))
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 4)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        table.write(bad.select(F.assert_true(F.col("id") < 0).alias("x")))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2]
    table.write(spark.range(4))
    assert table.read().count() == 4


def test_duplicate_key_is_refused(spark, tables, scratch, monkeypatch):
    from apilens.plans import catalog

    original = catalog.REPORTS["total_requests"].build
    doubled = catalog.Report(
        "total_requests", lambda i: original(i).unionByName(original(i)), "id"
    )
    monkeypatch.setitem(catalog.REPORTS, "total_requests", doubled)
    inputs = Inputs(tables.request_logs(), tables.tasks(), tables.buckets())
    with pytest.raises(DuplicateKey):
        publish_reports(spark, inputs, ["total_requests"], scratch)
    assert read_published(spark, scratch, "total_requests") is None


def test_stamp_parsing(spark):
    # Made-up stamp texts for the test.
    texts = ["2025-12-31T21:00:00", "2025-12-31T21:00:00.5", "", "not-a-date", "2025-13-01T00:00:00",
             "31/12/2025 21:40", "2025-12-31 21:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_stamp("t")).collect()]
    assert got == [dt.datetime(2025, 12, 31, 21), dt.datetime(2025, 12, 31, 21, 0, 0, 500000)] + [None] * 6


def test_due_reports_matches_sql(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    actual = rows_of(due_reports(t.report_intervals(), t.last_refresh(), NOW))
    assert_same_rows(actual, sql_rows(duck(folder), due_reports_sql("2025-12-31 22:30:00")))


def due_now(tables):
    """Names of the published reports whose last refresh is unreadable, missing or too long ago."""
    last = {}
    for name, text in tables.last_refresh().collect():
        try:
            last[name] = dt.datetime.fromisoformat(text) if "T" in text else None
        except ValueError:
            last[name] = None
    return {
        r.report for r in tables.report_intervals().collect()
        if r.report in REPORTS and (not last.get(r.report) or last[r.report] + dt.timedelta(minutes=r.interval_minutes) <= NOW)
    }


def test_stopped_refresh_saves_no_stamps(spark, tables, scratch, monkeypatch):
    from apilens.plans import catalog

    stamps = StampStore(spark, os.path.join(scratch, "stamps"))
    stamps.create(tables.last_refresh())
    before = rows_of(stamps.read())
    failing = min(due_now(tables))

    def stop(inputs):
        raise RuntimeError("stopped")

    monkeypatch.setitem(catalog.REPORTS, failing, catalog.Report(failing, stop, "id"))
    with pytest.raises(RuntimeError, match="stopped"):
        runs.refresh_reports(tables, stamps, os.path.join(scratch, "reports"), NOW)
    assert rows_of(stamps.read()) == before
    monkeypatch.undo()
    again = runs.refresh_reports(tables, stamps, os.path.join(scratch, "reports"), NOW).collect()
    assert {r.report for r in again} == due_now(tables)


def test_scheduled_run_with_live_lookups(spark, tables, scratch):
    """Every due report is published with its row count, and every missing city of the chosen site is added."""
    stamps, store = StampStore(spark, os.path.join(scratch, "stamps")), GeoDimension(spark, os.path.join(scratch, "geo"))
    stamps.create(tables.last_refresh())
    store.create(tables.geo_data())
    site = tables.sessions().where("country = 'FR' and city <> ''").groupBy("website_id").count().orderBy(F.desc("count"), "website_id").first().website_id
    missing = geo.missing_cities(geo.candidate_cities(tables.sessions(), [site]), tables.geo_data()).count()
    # A made-up geocoder that finds every city in the same place.
    reply = '{"features": [{"properties": {"countrycode": "FR", "state": "X"}, "geometry": {"coordinates": [2.0, 48.0]}}]}'
    root = os.path.join(scratch, "reports")
    got = runs.scheduled_run(tables, stamps, root, store, NOW, websites=[site], resolver=lambda city: reply).collect()
    assert {r.name for r in got if r.step == "refresh"} == due_now(tables)
    assert all(r.rows == read_published(spark, root, r.name).count() for r in got if r.step == "refresh")
    assert missing > 0 and [(r.name, r.rows) for r in got if r.step == "enrich_geo"] == [("geo_data", missing)]
    assert store.read().count() == tables.geo_data().count() + missing


def test_refresh_saves_stamps_and_repeats_nothing(spark, tables, scratch):
    stamps = StampStore(spark, os.path.join(scratch, "stamps"))
    stamps.create(tables.last_refresh())
    before = dict(stamps.read().collect())
    first = runs.refresh_reports(tables, stamps, os.path.join(scratch, "reports"), NOW).collect()
    assert {r.report for r in first} == due_now(tables)
    again = runs.refresh_reports(tables, stamps, os.path.join(scratch, "reports"), NOW).collect()
    assert again == []
    after = dict(stamps.read().collect())
    for name, text in before.items():
        if name not in {r.report for r in first}:
            assert after[name] == text


def test_due_reports_ignore_session_zone(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        actual = rows_of(due_reports(t.report_intervals(), t.last_refresh(), NOW))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(actual, sql_rows(duck(folder), due_reports_sql("2025-12-31 22:30:00")))
