"""Quota exhaustion per key, and leftovers in the city dimension, on the sample tables and made-up rows."""

import datetime as dt

from apilens.operators import geo, traffic
from apilens.plans import geo_jobs, reports
from apilens.sources.schemas import GEO_DATA, REQUEST_LOGS
from apilens.sources.tables import Tables
from helpers import data_dir, rows_of


def test_quota_exhaustion(spark):
    at = dt.datetime(2025, 10, 1, 9)
    row = lambda i, key, status, limit=100, day=at: (i, day, at, "ip", "GET", "/", status, "v1", key, limit, 1, 10, None)
    rows = [row(1, "k", 200), row(2, "k", 429), row(2, "k", 429), row(3, "k", None), row(4, "k", 429, -1), row(5, None, 429), row(6, "", 200), row(7, "k", 429, 0, None)]
    found = rows_of(traffic.daily_quota_exhaustion(spark.createDataFrame(rows, REQUEST_LOGS)))
    day = dt.datetime(2025, 10, 1)
    assert set(found) == {("k", day, 3, 1, 33.333333), ("", day, 1, 0, 0.0), ("k", None, 1, 1, 100.0)}


def test_quota_requests_add_up(spark):
    folder = data_dir("sf0.001")
    total = reports.daily_quota_exhaustion(spark, folder).agg({"requests": "sum"}).first()[0]
    assert total == reports.requests_with_key(spark, folder).first()["total"]


def test_stale_rows(spark):
    t = Tables(spark, data_dir("sf0.001"))
    counts = dict(geo.site_sessions(t.sessions(), t.websites()).groupBy("city").count().collect())
    busy = max((c for c in counts if c), key=counts.get)
    rows = [(busy, "", None, 0.0, 0.0), ("Nowhere at all", "", "", 0.0, 0.0), ("a", None, "", 0.0, 0.0), ("b", "FR", "", 0.0, 0.0), ("c", "", "", 1.0, 0.0)]
    found = geo.stale_geo_rows(t.sessions(), t.websites(), spark.createDataFrame(rows, GEO_DATA))
    assert {(r.city, r.sessions) for r in found.collect()} == {(busy, counts[busy]), ("Nowhere at all", 0)}
    assert geo_jobs.stale_geo_rows(spark, data_dir("sf0.001")).columns[-1] == "sessions"
