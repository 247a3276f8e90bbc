"""Merging new rows into a stored report equals recomputing it in full, and
repeating a merge changes nothing."""

import datetime as dt
import os

import pytest

from apilens.operators import jobs_sql, traffic_sql
from apilens.plans import incremental as inc
from apilens.sources.tables import Tables
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows

CUTOFF = dt.datetime(2025, 11, 15)
CASES = {
    "hourly_requests": (inc.HOURLY_REQUESTS, "request_logs", traffic_sql.HOURLY_REQUESTS),
    "daily_status_breakdown": (inc.DAILY_STATUS_BREAKDOWN, "request_logs", traffic_sql.DAILY_STATUS_BREAKDOWN),
    "requests_by_api_version": (inc.REQUESTS_BY_API_VERSION, "request_logs", traffic_sql.REQUESTS_BY_API_VERSION),
    "daily_task_summary": (inc.DAILY_TASK_SUMMARY, "tasks", jobs_sql.DAILY_TASK_SUMMARY),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_merge_equals_full(spark, scratch, name, scale):
    spec, table, sql = CASES[name]
    folder = data_dir(scale)
    rows = getattr(Tables(spark, folder), table)()
    report = inc.IncrementalReport(spark, os.path.join(scratch, name), spec)
    report.initialize(rows, CUTOFF)
    first = rows_of(report.merge(rows, CUTOFF))
    versions = report.table.versions()
    second = rows_of(report.merge(rows, CUTOFF))
    assert report.table.versions() == versions
    assert first == second
    assert_same_rows(first, sql_rows(duck(folder), sql))


def test_null_sums_add_as_missing(spark):
    a = spark.createDataFrame([(1, None), (2, 5), (None, 1)], "k int, v bigint")
    b = spark.createDataFrame([(1, 3), (2, None), (3, None), (None, 2)], "k int, v bigint")
    got = sorted(inc.merge_additive(a, b, "k", ["v"]).collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [tuple(r) for r in got] == [(1, 3), (2, 5), (3, None), (None, 3)]


def test_session_zone_does_not_shift_the_cutoff(spark, scratch):
    folder = data_dir("sf0.01")
    rows = Tables(spark, folder).request_logs()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        report = inc.IncrementalReport(spark, os.path.join(scratch, "z"), inc.HOURLY_REQUESTS)
        report.initialize(rows, CUTOFF)
        early = rows.where(rows.received_at < dt.datetime(2025, 11, 15).isoformat(sep=" "))
        stored = rows_of(report.read())
        merged = rows_of(report.merge(rows, CUTOFF))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    from apilens.operators import traffic

    assert stored == rows_of(traffic.hourly_requests(early))
    assert_same_rows(merged, sql_rows(duck(folder), traffic_sql.HOURLY_REQUESTS))


def _grouped(rows):
    out = {}
    for k, v in rows:
        present = out.get(k, ("absent",))
        if present == ("absent",):
            out[k] = v
        elif present is None:
            out[k] = v
        elif v is not None:
            out[k] = present + v
    return out


def test_merge_equals_aggregating_the_union(spark):
    import random

    rng = random.Random(7)
    keys = [None, 0, 1, 2, 3]
    for _ in range(5):
        a = [(rng.choice(keys), rng.choice([None, -3, 0, 4, 9])) for _ in range(rng.randint(0, 8))]
        b = [(rng.choice(keys), rng.choice([None, -3, 0, 4, 9])) for _ in range(rng.randint(0, 8))]
        stored = spark.createDataFrame(list(_grouped(a).items()), "k int, v bigint")
        delta = spark.createDataFrame(list(_grouped(b).items()), "k int, v bigint")
        got = {r.k: r.v for r in inc.merge_additive(stored, delta, "k", ["v"]).collect()}
        assert got == _grouped(a + b), (a, b)
