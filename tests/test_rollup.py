"""Reports rolled up from the hourly traffic cube equal the independent SQL
statements of the same reports."""

import pytest

from apilens.operators import rollup, traffic_sql
from apilens.sources.tables import Tables
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows

CASES = {
    "total_requests": (rollup.total_requests, (), traffic_sql.TOTAL_REQUESTS),
    "status_path_requests": (rollup.status_path_requests, (), traffic_sql.STATUS_PATH_REQUESTS),
    "status_200": (rollup.status_total, (200,), traffic_sql.STATUS_200),
    "status_503": (rollup.status_total, (503,), traffic_sql.STATUS_503),
    "requests_with_key": (rollup.requests_with_key, (), traffic_sql.REQUESTS_WITH_KEY),
    "max_ratelimit_used": (rollup.max_ratelimit_used, (), traffic_sql.MAX_RATELIMIT_USED),
    "avg_ratelimit_used": (rollup.avg_ratelimit_used, (), traffic_sql.AVG_RATELIMIT_USED),
    "max_ratelimit_limit": (rollup.max_ratelimit_limit, (), traffic_sql.MAX_RATELIMIT_LIMIT),
    "status_breakdown": (rollup.status_breakdown, (), traffic_sql.STATUS_BREAKDOWN),
    "requests_by_api_version": (rollup.requests_by_api_version, (), traffic_sql.REQUESTS_BY_API_VERSION),
    "requests_by_method": (rollup.requests_by_method, (), traffic_sql.REQUESTS_BY_METHOD),
    "hourly_error_rate": (rollup.hourly_error_rate, (), traffic_sql.HOURLY_ERROR_RATE),
    "hourly_requests": (rollup.hourly_requests, (), traffic_sql.HOURLY_REQUESTS),
    "hour_of_day_requests": (rollup.hour_of_day_requests, (), traffic_sql.HOUR_OF_DAY_REQUESTS),
    "hourly_ratelimit_used": (rollup.hourly_ratelimit_used, (), traffic_sql.HOURLY_RATELIMIT_USED),
    "hourly_process_time": (rollup.hourly_process_time, (), traffic_sql.HOURLY_PROCESS_TIME),
    "hourly_under_200ms": (rollup.hourly_under_200ms, (), traffic_sql.HOURLY_UNDER_200MS),
    "daily_status_302": (rollup.daily_status, (302,), traffic_sql.DAILY_STATUS_302),
    "daily_status_429": (rollup.daily_status, (429,), traffic_sql.DAILY_STATUS_429),
    "daily_status_breakdown": (rollup.daily_status_breakdown, (), traffic_sql.DAILY_STATUS_BREAKDOWN),
}


@pytest.fixture(scope="module")
def cubes(spark):
    out = {}
    for scale in ("sf0.01", "odd"):
        out[scale] = rollup.traffic_cube(Tables(spark, data_dir(scale)).request_logs()).cache()
    yield out
    for c in out.values():
        c.unpersist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_rollup_matches_sql(cubes, name, scale):
    fn, args, sql = CASES[name]
    actual = rows_of(fn(cubes[scale], *args))
    assert_same_rows(actual, sql_rows(duck(data_dir(scale)), sql))


def test_empty_cube(spark):
    from apilens.sources.schemas import REQUEST_LOGS

    cube = rollup.traffic_cube(spark.createDataFrame([], REQUEST_LOGS))
    assert [tuple(r) for r in rollup.total_requests(cube).collect()] == [(1, 0)]
    assert [tuple(r) for r in rollup.avg_ratelimit_used(cube).collect()] == [(1, None)]
    assert rollup.status_breakdown(cube).first().status_404 == 0
