"""Estimates stay within their stated bounds of the exact reports."""

import pytest

from apilens.operators import approx, traffic
from apilens.sources.schemas import REQUEST_LOGS
from apilens.sources.tables import Tables
from helpers import data_dir


def _close(est, exact, small_slack=0):
    if exact == 0:
        return est == 0
    if exact < 20 and small_slack:
        return abs(est - exact) <= small_slack
    return abs(est - exact) <= 0.05 * exact


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logs(spark, request):
    return Tables(spark, data_dir(request.param)).request_logs()


def test_single_row_estimates(logs):
    assert _close(approx.approx_unique_ips(logs).first().total, traffic.unique_ips(logs).first().total)
    assert _close(approx.approx_distinct_keys(logs).first().total, traffic.distinct_keys(logs).first().total)


def test_hourly_estimates(logs):
    est = dict(approx.approx_hourly_unique_visitors(logs).collect())
    exact = dict(traffic.hourly_unique_visitors(logs).collect())
    assert set(est) == set(exact)
    assert all(_close(est[h], exact[h], small_slack=1) for h in exact)
    est = [tuple(r) for r in approx.approx_hour_of_day_unique_ips(logs).collect()]
    exact = [tuple(r) for r in traffic.hour_of_day_unique_ips(logs).collect()]
    assert [h for h, _ in est] == [h for h, _ in exact]
    assert all(_close(a, b, small_slack=1) for (_, a), (_, b) in zip(est, exact))


def test_top_params_estimate(logs):
    exact_all = dict(traffic.param_usage(logs).collect())
    exact_top = traffic.top_params(logs).collect()
    t = exact_top[-1].total
    got = {r.param: r.total for r in approx.approx_top_params(logs).collect()}
    assert len(got) <= 10
    for name, total in got.items():
        assert abs(total - exact_all[name]) <= 0.02 * exact_all[name]
        assert exact_all[name] >= 0.98 * t
    for name, total in exact_all.items():
        if total > 1.02 * t:
            assert name in got


def test_flat_distribution_is_exact(spark):
    # Made-up requests: 50 parameter names used once each, so names
    # settle the top ten.
    rows = [(i, None, None, None, None, None, None, None, None, None, None, None, f'{{"p{i:02d}":1}}')
            for i in range(50)]
    logs = spark.createDataFrame(rows, REQUEST_LOGS)
    got = [tuple(r) for r in approx.approx_top_params(logs).collect()]
    assert got == [(f"p{i:02d}", 1) for i in range(10)]


def test_copies_of_a_request_count_once(spark):
    # Made-up requests: each is delivered three times, and one has no names.
    rows = [(i, None, None, None, None, None, None, None, None, None, None, None, text)
            for i, text in enumerate(['{"a":1,"b":2}', '{"a":3}', '{}']) for _ in range(3)]
    got = [tuple(r) for r in approx.approx_top_params(spark.createDataFrame(rows, REQUEST_LOGS)).collect()]
    assert got == [("a", 2), ("b", 1)]
