"""The health-path spelling report and the hourly latency percentiles."""

import math

import pytest
from pyspark.sql import functions as F

from apilens.operators import traffic, traffic_sql
from apilens.plans import reports
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_path_variants_matches_sql(spark, scale):
    folder = data_dir(scale)
    actual = rows_of(reports.status_path_variants(spark, folder))
    assert_same_rows(actual, sql_rows(duck(folder), traffic_sql.STATUS_PATH_VARIANTS))


def test_exact_spelling_row_equals_status_path_report(spark):
    folder = data_dir("sf0.01")
    variants = dict(reports.status_path_variants(spark, folder).collect())
    assert variants.get("/v1/status", 0) == reports.status_path_requests(spark, folder).first().total


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_are_within_rank_bound(spark, scale):
    logs = reports.scan_request_logs(spark, data_dir(scale))
    got = {r.hour: r for r in traffic.hourly_latency_percentiles(logs).collect()}
    req = traffic.metered(traffic.unique_requests(logs, "created_at", "ratelimit_limit", "process_time"))
    values = {
        r.hour: sorted(v for v in r.v)
        for r in req.groupBy(traffic.hour_bucket("created_at").alias("hour"))
        .agg(F.collect_list("process_time").alias("v"))
        .collect()
    }
    assert set(got) == set(values)
    for hour, vals in values.items():
        row = got[hour]
        if not vals:
            assert row.p50_ms is None and row.p99_ms is None
            continue
        n = len(vals)
        slack = math.ceil(n / traffic.PERCENTILE_ACCURACY) + 1
        for p, v in zip(traffic.LATENCY_PERCENTILES, (row.p50_ms, row.p95_ms, row.p99_ms)):
            target = max(0, math.ceil(p * n) - 1)
            lo, hi = vals[max(0, target - slack)], vals[min(n - 1, target + slack)]
            assert lo <= v <= hi, (hour, p, v, lo, hi)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_top_clients_matches_sql(spark, scale):
    folder = data_dir(scale)
    actual = rows_of(reports.daily_top_clients(spark, folder))
    assert_same_rows(actual, sql_rows(duck(folder), traffic_sql.DAILY_TOP_CLIENTS))


def test_top_clients_do_not_depend_on_buckets(spark):
    logs = reports.scan_request_logs(spark, data_dir("sf0.01"))
    one = rows_of(traffic.daily_top_clients(logs, buckets=1))
    assert rows_of(traffic.daily_top_clients(logs, buckets=7)) == one
    assert rows_of(traffic.daily_top_clients(logs, buckets=64)) == one
