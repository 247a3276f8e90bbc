"""The published reports: name -> how to compute it and its unique key.

Every report reads the access log, the run table or the bucket table. Count,
sum and mean reports of the log roll up from one hourly traffic cube
(``apilens.operators.rollup``), so publishing them reads the log once; the
distinct-count and parameter reports read the log's columns they need. The
first column of each report is its key; a publish refuses a report whose key
repeats a non-NULL value.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from apilens.operators import jobs, rollup, traffic


@dataclass(frozen=True)
class Inputs:
    """The frames a report may read."""

    logs: DataFrame
    tasks: DataFrame
    buckets: DataFrame
    # True when ``logs`` already holds one row per log_id.
    logs_unique: bool = False
    # The hourly traffic cube of ``logs``, when already computed.
    cube: DataFrame | None = None

    def traffic_cube(self) -> DataFrame:
        if self.cube is not None:
            return self.cube
        return rollup.traffic_cube(self.logs, deduplicated=self.logs_unique)


@dataclass(frozen=True)
class Report:
    name: str
    build: Callable[[Inputs], DataFrame]
    key: str
    # True when the report rolls up from the hourly traffic cube.
    from_cube: bool = False


def _logs(fn):
    return lambda i: fn(i.logs, deduplicated=i.logs_unique)


def _cube(fn, *args):
    return lambda i: fn(i.traffic_cube(), *args)


def _tasks(fn):
    return lambda i: fn(i.tasks)


_ENTRIES = [
    Report("daily_task_duration", _tasks(jobs.daily_task_duration), "day"),
    Report("daily_task_requests", _tasks(jobs.daily_task_requests), "date"),
    Report("daily_task_count", _tasks(jobs.daily_task_count), "date"),
    Report("daily_task_deltas", _tasks(jobs.daily_task_deltas), "date"),
    Report("total_requests", _cube(rollup.total_requests), "id", from_cube=True),
    Report("status_path_requests", _cube(rollup.status_path_requests), "id", from_cube=True),
    Report("unique_ips", _logs(traffic.unique_ips), "id"),
    Report("status_200", _cube(rollup.status_total, 200), "id", from_cube=True),
    Report("status_404", _cube(rollup.status_total, 404), "id", from_cube=True),
    Report("status_500", _cube(rollup.status_total, 500), "id", from_cube=True),
    Report("status_503", _cube(rollup.status_total, 503), "id", from_cube=True),
    Report("requests_with_key", _cube(rollup.requests_with_key), "id", from_cube=True),
    Report("max_ratelimit_used", _cube(rollup.max_ratelimit_used), "id", from_cube=True),
    Report("avg_ratelimit_used", _cube(rollup.avg_ratelimit_used), "id", from_cube=True),
    Report("max_ratelimit_limit", _cube(rollup.max_ratelimit_limit), "id", from_cube=True),
    Report("bucket_count", lambda i: traffic.bucket_count(i.buckets), "id"),
    Report("distinct_keys", _logs(traffic.distinct_keys), "id"),
    Report("status_breakdown", _cube(rollup.status_breakdown), "id", from_cube=True),
    Report("requests_by_api_version", _cube(rollup.requests_by_api_version), "version", from_cube=True),
    Report("requests_by_method", _cube(rollup.requests_by_method), "method", from_cube=True),
    Report("top_params", _logs(traffic.top_params), "param"),
    Report("hourly_error_rate", _cube(rollup.hourly_error_rate), "hour", from_cube=True),
    Report("hourly_requests", _cube(rollup.hourly_requests), "hour", from_cube=True),
    Report("hour_of_day_requests", _cube(rollup.hour_of_day_requests), "hour_of_day", from_cube=True),
    Report("hourly_unique_visitors", _logs(traffic.hourly_unique_visitors), "hour"),
    Report("hour_of_day_unique_ips", _logs(traffic.hour_of_day_unique_ips), "hour_of_day"),
    Report("hourly_ratelimit_used", _cube(rollup.hourly_ratelimit_used), "hour", from_cube=True),
    Report("hourly_process_time", _cube(rollup.hourly_process_time), "hour", from_cube=True),
    Report("hourly_under_200ms", _cube(rollup.hourly_under_200ms), "hour", from_cube=True),
    Report("daily_status_200", _cube(rollup.daily_status, 200), "day", from_cube=True),
    Report("daily_status_302", _cube(rollup.daily_status, 302), "day", from_cube=True),
    Report("daily_status_400", _cube(rollup.daily_status, 400), "day", from_cube=True),
    Report("daily_status_404", _cube(rollup.daily_status, 404), "day", from_cube=True),
    Report("daily_status_405", _cube(rollup.daily_status, 405), "day", from_cube=True),
    Report("daily_status_429", _cube(rollup.daily_status, 429), "day", from_cube=True),
    Report("daily_status_500", _cube(rollup.daily_status, 500), "day", from_cube=True),
    Report("daily_status_503", _cube(rollup.daily_status, 503), "day", from_cube=True),
]

REPORTS: dict[str, Report] = {r.name: r for r in _ENTRIES}
