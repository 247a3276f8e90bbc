"""Hand-computed answers on a tiny access log with the awkward cases: NULLs,
negative quotas, a redelivered row, repeated and nested JSON keys, text that
is not a JSON object, an hour boundary, and the 200 ms threshold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apilens.operators import traffic
from apilens.sources.schemas import BUCKETS, REQUEST_LOGS

T = dt.datetime


def _rows():
    # Made-up log rows for the test.
    return [
        (1, T(2024, 1, 1, 10, 0), T(2024, 1, 1, 10, 0), "a", "GET", "/v1/status", 200, "v1", "k1", 100, 10, 199, '{"q":"x","page":"1"}'),
        (2, T(2024, 1, 1, 10, 59, 59, 999999), T(2024, 1, 1, 11), "a", "GET", "/v1/items", 404, "v1", None, 0, -1, 200, '{"q":null}'),
        (3, T(2024, 1, 1, 10, 30), T(2024, 1, 1, 10, 30), "b", "POST", "/v1/status", 500, "v2", "k2", -1, 70, 50, "{}"),
        (4, T(2024, 1, 1, 10, 45), T(2024, 1, 1, 10, 45), None, "GET", "/v1/items", None, None, "", 100, None, None, None),
        (5, T(2024, 1, 2, 10, 0), T(2024, 1, 2, 10, 0), "c", "GET", "/v1/items", 200, "v1", "k1", 200, 20, 300, '{"q":"1","q":"2","f":{"z":1}}'),
        (6, T(2024, 1, 2, 11, 0), T(2024, 1, 2, 11, 0), "d", "GET", "/v1/status/", 503, "v1", None, None, 0, 10, "[1]"),
        # A redelivered copy of request 5: counted once.
        (5, T(2024, 1, 2, 10, 0), T(2024, 1, 2, 10, 0), "c", "GET", "/v1/items", 200, "v1", "k1", 200, 20, 300, '{"q":"1","q":"2","f":{"z":1}}'),
        (7, None, T(2024, 1, 3), "e", "get", "/V1/status", 302, None, "k3", 5, 1, None, "not json"),
        (8, T(2024, 1, 3, 0, 0), T(2024, 1, 3), "e", "PUT", "/v1/x", 200, "v1", "k3", 5, 1, 1, '{"a":1} trailing'),
    ]


@pytest.fixture
def logs(spark):
    return spark.createDataFrame(_rows(), REQUEST_LOGS)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_single_row_metrics(logs, spark):
    assert one(traffic.total_requests(logs)).total == 8
    assert one(traffic.status_path_requests(logs)).total == 1
    assert one(traffic.unique_ips(logs)).total == 5
    assert one(traffic.status_200(logs)).total == 3
    assert one(traffic.status_404(logs)).total == 1
    assert one(traffic.status_500(logs)).total == 0
    assert one(traffic.status_503(logs)).total == 0
    assert one(traffic.requests_with_key(logs)).total == 5
    assert one(traffic.max_ratelimit_used(logs)).max_used == 70
    assert one(traffic.avg_ratelimit_used(logs)).avg_used == pytest.approx((10 + 70 + 20 + 0 + 1 + 1) / 6)
    assert one(traffic.max_ratelimit_limit(logs)).max_limit == 200
    assert one(traffic.distinct_keys(logs)).total == 3
    b = one(traffic.status_breakdown(logs))
    assert (b.status_200, b.status_302, b.status_404, b.status_503) == (3, 1, 1, 0)


def test_empty_input(spark):
    empty = spark.createDataFrame([], REQUEST_LOGS)
    assert one(traffic.total_requests(empty)).total == 0
    assert one(traffic.unique_ips(empty)).total == 0
    assert one(traffic.max_ratelimit_used(empty)).max_used is None
    assert one(traffic.avg_ratelimit_used(empty)).avg_used is None
    b = one(traffic.status_breakdown(empty)).asDict()
    assert b == {"id": 1, **{f"status_{c}": 0 for c in (200, 302, 400, 404, 405, 429, 500, 503)}}
    overview = one(traffic.traffic_overview(empty, spark.createDataFrame([], BUCKETS))).asDict()
    assert overview["total_requests"] == 0 and overview["avg_ratelimit_used"] is None
    assert traffic.hourly_requests(empty).count() == 0
    assert traffic.top_params(empty).count() == 0


def test_params_names(logs):
    got = [tuple(r) for r in traffic.top_params(logs).collect()]
    assert got == [("q", 3), ("f", 1), ("page", 1)]


def test_params_reject_trailing_text(logs):
    got = dict(traffic.param_usage(logs).collect())
    assert "a" not in got
    assert got == {"q": 3, "f": 1, "page": 1}


def test_hourly(logs):
    h = {r.hour: r for r in traffic.hourly_traffic_summary(logs).collect()}
    r10 = h[T(2024, 1, 1, 10)]
    assert (r10.requests, r10.error_pct, r10.visitors, r10.fast_pct) == (4, 50.0, 2, 50.0)
    assert r10.avg_used == pytest.approx(4.5) and r10.avg_ms == pytest.approx(199.5)
    r11 = h[T(2024, 1, 2, 11)]
    assert (r11.requests, r11.error_pct, r11.avg_used, r11.avg_ms) == (1, 100.0, None, None)
    assert h[None].requests == 1
    assert dict(traffic.hourly_requests(logs).collect())[T(2024, 1, 2, 10)] == 1


def test_hour_of_day(logs):
    got = [tuple(r) for r in traffic.hour_of_day_requests(logs).collect()]
    assert got == [(0, 1), (10, 4), (None, 1)]


def test_daily_status(logs):
    got = {tuple(r) for r in traffic.daily_status_200(logs).collect()}
    assert got == {(T(2024, 1, 1), 1), (T(2024, 1, 2), 1), (T(2024, 1, 3), 1)}
    rows = traffic.daily_status_breakdown(logs).where(F.col("day").isNull()).collect()
    assert rows[0].status_302 == 1 and rows[0].status_200 == 0


def test_hour_bucket_ignores_session_zone(spark, logs):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        paris = sorted(traffic.hourly_requests(logs).collect(), key=lambda r: (r.hour is None, r.hour or T(1, 1, 1)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted(traffic.hourly_requests(logs).collect(), key=lambda r: (r.hour is None, r.hour or T(1, 1, 1)))
    assert paris == utc
