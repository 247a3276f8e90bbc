"""Reports rolled up from one compact hourly aggregate of the access log.

``traffic_cube`` reads the log once, removes redelivered copies, and groups
the requests by (hour, status, method, api_version, metered, status path)
with additive measures: counts, sums and maxima. Its size is bounded by
hours x distinct statuses x methods x versions, not by the number of
requests, so the count, sum and mean reports below are tiny aggregates over
it. Publishing all reports therefore reads the log once for these reports
instead of once per report.

Distinct counts and parameter names do not roll up; those reports read the
log themselves (``apilens.operators.traffic``). Each function here returns
exactly what the function of the same name in ``traffic`` returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.functions.columns import (
    ERROR_STATUS,
    FAST_MS,
    STATUS_PATH,
    TRACKED_STATUSES,
    hour_bucket,
)
from apilens.operators.traffic import STATUS_COLUMNS, single_row_id, unique_requests

def traffic_cube(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests grouped by (hour, status, method, api_version, metered,
    status_path) with additive measures."""
    # Keys and flags are derived before removing copies, so the shuffle
    # carries short values instead of paths and keys.
    req = unique_requests(
        logs,
        hour_bucket("created_at").alias("hour"),
        "status",
        "method",
        "api_version",
        F.coalesce(F.col("ratelimit_limit") >= 0, F.lit(False)).alias("metered"),
        F.coalesce(F.col("path") == F.lit(STATUS_PATH), F.lit(False)).alias("status_path"),
        F.col("api_key").isNotNull().alias("has_key"),
        "ratelimit_limit",
        "ratelimit_used",
        "process_time",
        deduplicated=deduplicated,
    )
    used, pt = F.col("ratelimit_used"), F.col("process_time")
    return req.groupBy(
        "hour", "status", "method", "api_version", "metered", "status_path"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("has_key")).alias("with_key"),
        F.sum(used.cast("long")).alias("used_sum"),
        F.count(used).alias("used_n"),
        F.sum(F.when(used >= 0, used.cast("long"))).alias("used_nonneg_sum"),
        F.count(F.when(used >= 0, used)).alias("used_nonneg_n"),
        F.sum(pt.cast("long")).alias("pt_sum"),
        F.count(pt).alias("pt_n"),
        F.count_if(pt < FAST_MS).alias("fast"),
        F.max(used).alias("max_used"),
        F.max(F.col("ratelimit_limit")).alias("max_limit"),
    )


def _metered(cube: DataFrame) -> DataFrame:
    return cube.where(F.col("metered"))


def _total(df: DataFrame, cond=None) -> DataFrame:
    n = F.col("n") if cond is None else F.when(cond, F.col("n"))
    return df.agg(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("total")).select(single_row_id(), "total")


def _mean(s: str, n: str):
    return (F.sum(s) / F.sum(n)).cast("double")


def total_requests(cube):
    return _total(cube)


def status_path_requests(cube):
    return _total(_metered(cube), F.col("status_path"))


def status_total(cube, status: int):
    return _total(_metered(cube), F.col("status") == status)


def requests_with_key(cube):
    m = _metered(cube)
    return m.agg(F.coalesce(F.sum("with_key"), F.lit(0)).cast("long").alias("total")).select(
        single_row_id(), "total"
    )


def max_ratelimit_used(cube):
    return cube.agg(F.max("max_used").alias("max_used")).select(single_row_id(), "max_used")


def avg_ratelimit_used(cube):
    return cube.agg(_mean("used_nonneg_sum", "used_nonneg_n").alias("avg_used")).select(
        single_row_id(), "avg_used"
    )


def max_ratelimit_limit(cube):
    return _metered(cube).agg(F.max("max_limit").alias("max_limit")).select(single_row_id(), "max_limit")


def status_breakdown(cube):
    m = _metered(cube)
    return m.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("status") == c, F.col("n"))), F.lit(0)).cast("long").alias(
                f"status_{c}"
            )
            for c in TRACKED_STATUSES
        ]
    ).select(single_row_id(), *STATUS_COLUMNS)


def requests_by_api_version(cube):
    return _metered(cube).groupBy(F.col("api_version").alias("version")).agg(
        F.sum("n").cast("long").alias("total")
    )


def requests_by_method(cube):
    return _metered(cube).groupBy("method").agg(F.sum("n").cast("long").alias("total"))


def hourly_error_rate(cube):
    return cube.groupBy("hour").agg(
        (
            F.lit(100.0) * F.coalesce(F.sum(F.when(F.col("status") >= ERROR_STATUS, F.col("n"))), F.lit(0))
            / F.sum("n")
        ).alias("error_pct")
    )


def hourly_requests(cube):
    return cube.groupBy("hour").agg(F.sum("n").cast("long").alias("requests"))


def hourly_ratelimit_used(cube):
    return _metered(cube).groupBy("hour").agg(_mean("used_sum", "used_n").alias("avg_used"))


def hourly_process_time(cube):
    return _metered(cube).groupBy("hour").agg(_mean("pt_sum", "pt_n").alias("avg_ms"))


def hourly_under_200ms(cube):
    return cube.groupBy("hour").agg((F.lit(100.0) * F.sum("fast") / F.sum("n")).alias("fast_pct"))


def hour_of_day_requests(cube):
    return (
        _metered(cube)
        .groupBy(F.hour("hour").alias("hour_of_day"))
        .agg(F.sum("n").cast("long").alias("total"))
        .orderBy(F.asc_nulls_last("hour_of_day"))
        .limit(24)
    )


def daily_status(cube, status: int):
    return (
        _metered(cube)
        .where(F.col("status") == status)
        .groupBy(F.to_date("hour").cast("timestamp_ntz").alias("day"))
        .agg(F.sum("n").cast("long").alias("total"))
    )


def daily_status_breakdown(cube):
    return (
        _metered(cube)
        .where(F.col("status").isin(*TRACKED_STATUSES))
        .groupBy(F.to_date("hour").cast("timestamp_ntz").alias("day"))
        .agg(
            *[
                F.coalesce(F.sum(F.when(F.col("status") == c, F.col("n"))), F.lit(0))
                .cast("long")
                .alias(f"status_{c}")
                for c in TRACKED_STATUSES
            ]
        )
    )
