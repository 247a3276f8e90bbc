"""Report jobs over the tables of one folder.

Each function takes ``(spark, root)``, where ``root`` holds the input tables
as ``<root>/<table>.parquet``, and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from apilens.operators import approx, checks, forecast, imports, jobs, quota, request_paths, restaurants, traffic, usage, visits
from apilens.sources.tables import Tables


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).request_logs()


def _tasks(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).tasks()


# ---- input scans

def scan_request_logs(spark, root):
    return Tables(spark, root).request_logs()


def scan_tasks(spark, root):
    return Tables(spark, root).tasks()


def scan_sessions(spark, root):
    return Tables(spark, root).sessions()


def scan_buckets(spark, root):
    return Tables(spark, root).buckets()


def scan_geo_data(spark, root):
    return Tables(spark, root).geo_data()


# ---- single-row metrics

def total_requests(spark, root):
    return traffic.total_requests(_logs(spark, root))


def status_path_requests(spark, root):
    return traffic.status_path_requests(_logs(spark, root))


def unique_ips(spark, root):
    return traffic.unique_ips(_logs(spark, root))


def status_200(spark, root):
    return traffic.status_200(_logs(spark, root))


def status_404(spark, root):
    return traffic.status_404(_logs(spark, root))


def status_500(spark, root):
    return traffic.status_500(_logs(spark, root))


def status_503(spark, root):
    return traffic.status_503(_logs(spark, root))


def requests_with_key(spark, root):
    return traffic.requests_with_key(_logs(spark, root))


def max_ratelimit_used(spark, root):
    return traffic.max_ratelimit_used(_logs(spark, root))


def avg_ratelimit_used(spark, root):
    return traffic.avg_ratelimit_used(_logs(spark, root))


def max_ratelimit_limit(spark, root):
    return traffic.max_ratelimit_limit(_logs(spark, root))


def bucket_count(spark, root):
    return traffic.bucket_count(Tables(spark, root).buckets())


def distinct_keys(spark, root):
    return traffic.distinct_keys(_logs(spark, root))


def status_breakdown(spark, root):
    return traffic.status_breakdown(_logs(spark, root))


def traffic_overview(spark, root):
    t = Tables(spark, root)
    return traffic.traffic_overview(t.request_logs(), t.buckets())


# ---- breakdowns

def requests_by_api_version(spark, root):
    return traffic.requests_by_api_version(_logs(spark, root))


def requests_by_method(spark, root):
    return traffic.requests_by_method(_logs(spark, root))


def top_params(spark, root):
    return traffic.top_params(_logs(spark, root))


# ---- hourly

def hourly_error_rate(spark, root):
    return traffic.hourly_error_rate(_logs(spark, root))


def hourly_requests(spark, root):
    return traffic.hourly_requests(_logs(spark, root))


def hour_of_day_requests(spark, root):
    return traffic.hour_of_day_requests(_logs(spark, root))


def hourly_unique_visitors(spark, root):
    return traffic.hourly_unique_visitors(_logs(spark, root))


def hour_of_day_unique_ips(spark, root):
    return traffic.hour_of_day_unique_ips(_logs(spark, root))


def hourly_ratelimit_used(spark, root):
    return traffic.hourly_ratelimit_used(_logs(spark, root))


def hourly_process_time(spark, root):
    return traffic.hourly_process_time(_logs(spark, root))


def hourly_under_200ms(spark, root):
    return traffic.hourly_under_200ms(_logs(spark, root))


def hourly_traffic_summary(spark, root):
    return traffic.hourly_traffic_summary(_logs(spark, root))


# ---- daily status

def daily_status_200(spark, root):
    return traffic.daily_status_200(_logs(spark, root))


def daily_status_302(spark, root):
    return traffic.daily_status_302(_logs(spark, root))


def daily_status_400(spark, root):
    return traffic.daily_status_400(_logs(spark, root))


def daily_status_404(spark, root):
    return traffic.daily_status_404(_logs(spark, root))


def daily_status_405(spark, root):
    return traffic.daily_status_405(_logs(spark, root))


def daily_status_429(spark, root):
    return traffic.daily_status_429(_logs(spark, root))


def daily_status_500(spark, root):
    return traffic.daily_status_500(_logs(spark, root))


def daily_status_503(spark, root):
    return traffic.daily_status_503(_logs(spark, root))


def daily_status_breakdown(spark, root):
    return traffic.daily_status_breakdown(_logs(spark, root))


# ---- job runs

def completed_tasks(spark, root):
    return jobs.completed_tasks(_tasks(spark, root))


def daily_task_duration(spark, root):
    return jobs.daily_task_duration(_tasks(spark, root))


def daily_task_requests(spark, root):
    return jobs.daily_task_requests(_tasks(spark, root))


def daily_task_count(spark, root):
    return jobs.daily_task_count(_tasks(spark, root))


def daily_task_deltas(spark, root):
    return jobs.daily_task_deltas(_tasks(spark, root))


def daily_task_summary(spark, root):
    return jobs.daily_task_summary(_tasks(spark, root))


# ---- data checks

def duplicate_keys(spark, root):
    return checks.duplicate_log_ids(_logs(spark, root))


# ---- estimates

def approx_unique_ips(spark, root):
    return approx.approx_unique_ips(_logs(spark, root))


def approx_distinct_keys(spark, root):
    return approx.approx_distinct_keys(_logs(spark, root))


def approx_hourly_unique_visitors(spark, root):
    return approx.approx_hourly_unique_visitors(_logs(spark, root))


def approx_hour_of_day_unique_ips(spark, root):
    return approx.approx_hour_of_day_unique_ips(_logs(spark, root))


def approx_top_params(spark, root):
    return approx.approx_top_params(_logs(spark, root))


# ---- health path and latency

def status_path_variants(spark, root):
    return traffic.status_path_variants(_logs(spark, root))


def hourly_latency_percentiles(spark, root):
    return traffic.hourly_latency_percentiles(_logs(spark, root))


def daily_top_clients(spark, root):
    return traffic.daily_top_clients(_logs(spark, root))


def daily_quota_exhaustion(spark, root):
    return traffic.daily_quota_exhaustion(_logs(spark, root))


# ---- usage of the API

def endpoint_usage(spark, root):
    return usage.endpoint_usage(_logs(spark, root))


def menu_demand(spark, root):
    return usage.menu_demand(_logs(spark, root))


def client_retention(spark, root):
    return usage.client_retention(_logs(spark, root))


def service_incidents(spark, root):
    return usage.service_incidents(_logs(spark, root))


def client_visits(spark, root):
    return visits.client_visits(_logs(spark, root))


def common_request_paths(spark, root):
    return request_paths.common_request_paths(_logs(spark, root))


def related_restaurants(spark, root):
    return restaurants.related_restaurants(_logs(spark, root))


# ---- capacity planning

def quota_replay(spark, root, capacity=5, refill=dt.timedelta(hours=6)):
    return quota.quota_replay(_logs(spark, root), capacity, refill)


def traffic_forecast(spark, root, cutoff=dt.datetime(2025, 12, 1), days=14):
    return forecast.traffic_forecast(_logs(spark, root), cutoff, days)


# ---- requests and import runs

def data_age_at_request(spark, root):
    return imports.data_age_at_request(_logs(spark, root), _tasks(spark, root))


def requests_during_imports(spark, root):
    return imports.requests_during_imports(_logs(spark, root), _tasks(spark, root))
