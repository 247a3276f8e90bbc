"""Every access-log and job-run report equals its independent SQL statement,
run by DuckDB over the same Parquet tables."""

import pytest

from apilens.operators import jobs_sql, traffic_sql
from apilens.plans import reports
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows

CASES = {
    "total_requests": traffic_sql.TOTAL_REQUESTS,
    "status_path_requests": traffic_sql.STATUS_PATH_REQUESTS,
    "unique_ips": traffic_sql.UNIQUE_IPS,
    "status_200": traffic_sql.STATUS_200,
    "status_404": traffic_sql.STATUS_404,
    "status_500": traffic_sql.STATUS_500,
    "status_503": traffic_sql.STATUS_503,
    "requests_with_key": traffic_sql.REQUESTS_WITH_KEY,
    "max_ratelimit_used": traffic_sql.MAX_RATELIMIT_USED,
    "avg_ratelimit_used": traffic_sql.AVG_RATELIMIT_USED,
    "max_ratelimit_limit": traffic_sql.MAX_RATELIMIT_LIMIT,
    "bucket_count": traffic_sql.BUCKET_COUNT,
    "distinct_keys": traffic_sql.DISTINCT_KEYS,
    "status_breakdown": traffic_sql.STATUS_BREAKDOWN,
    "traffic_overview": traffic_sql.TRAFFIC_OVERVIEW,
    "requests_by_api_version": traffic_sql.REQUESTS_BY_API_VERSION,
    "requests_by_method": traffic_sql.REQUESTS_BY_METHOD,
    "top_params": traffic_sql.TOP_PARAMS,
    "hourly_error_rate": traffic_sql.HOURLY_ERROR_RATE,
    "hourly_requests": traffic_sql.HOURLY_REQUESTS,
    "hour_of_day_requests": traffic_sql.HOUR_OF_DAY_REQUESTS,
    "hourly_unique_visitors": traffic_sql.HOURLY_UNIQUE_VISITORS,
    "hour_of_day_unique_ips": traffic_sql.HOUR_OF_DAY_UNIQUE_IPS,
    "hourly_ratelimit_used": traffic_sql.HOURLY_RATELIMIT_USED,
    "hourly_process_time": traffic_sql.HOURLY_PROCESS_TIME,
    "hourly_under_200ms": traffic_sql.HOURLY_UNDER_200MS,
    "hourly_traffic_summary": traffic_sql.HOURLY_TRAFFIC_SUMMARY,
    "daily_status_200": traffic_sql.DAILY_STATUS_200,
    "daily_status_302": traffic_sql.DAILY_STATUS_302,
    "daily_status_400": traffic_sql.DAILY_STATUS_400,
    "daily_status_404": traffic_sql.DAILY_STATUS_404,
    "daily_status_405": traffic_sql.DAILY_STATUS_405,
    "daily_status_429": traffic_sql.DAILY_STATUS_429,
    "daily_status_500": traffic_sql.DAILY_STATUS_500,
    "daily_status_503": traffic_sql.DAILY_STATUS_503,
    "daily_status_breakdown": traffic_sql.DAILY_STATUS_BREAKDOWN,
    "duplicate_keys": traffic_sql.DUPLICATE_LOG_IDS,
    "completed_tasks": jobs_sql.COMPLETED_TASKS,
    "daily_task_duration": jobs_sql.DAILY_TASK_DURATION,
    "daily_task_requests": jobs_sql.DAILY_TASK_REQUESTS,
    "daily_task_count": jobs_sql.DAILY_TASK_COUNT,
    "daily_task_deltas": jobs_sql.DAILY_TASK_DELTAS,
    "daily_task_summary": jobs_sql.DAILY_TASK_SUMMARY,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    actual = rows_of(getattr(reports, name)(spark, folder))
    expected = sql_rows(duck(folder), CASES[name])
    assert_same_rows(actual, expected)
