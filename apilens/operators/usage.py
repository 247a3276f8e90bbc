"""Who uses the API and for what: endpoints, menus, returning clients, and
spells of failures.

Input is the conformed ``request_logs`` frame. As in ``apilens.operators.traffic``,
reports that count requests count each ``log_id`` once, and reports of distinct
clients read every row, since copies cannot change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apilens.functions.columns import ERROR_STATUS, col_of, count_rows, hour_bucket, percent_of_rows
from apilens.operators.traffic import metered, unique_requests

# Path of a restaurant's menu of one date.
MENU_PATH = r"^/v1/restaurants/([0-9]+)/menu/([0-9]{4}-[0-9]{2}-[0-9]{2})/?\z"

# Status at or above which the API itself failed.
FAILURE_STATUS = 500


def endpoint_of(path: str | Column) -> Column:
    """A path with its numeric parts as ``{id}`` and its date parts as ``{date}``.

    Case and a trailing slash are kept, so they make different endpoints.
    """

    def folded(part: Column) -> Column:
        return (
            F.when(part.rlike(r"^[0-9]+\z"), "{id}")
            .when(part.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "{date}")
            .otherwise(part)
        )

    return F.array_join(F.transform(F.split(col_of(path), "/"), folded), "/")


def endpoint_usage(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Metered requests, exact distinct clients, error percentage and mean
    latency (ms) per endpoint; a NULL path is its own group."""
    req = metered(
        unique_requests(
            logs, "ratelimit_limit", endpoint_of("path").alias("endpoint"), "hashed_ip", "status",
            "process_time", deduplicated=deduplicated,
        )
    )
    return req.groupBy("endpoint").agg(
        count_rows().alias("requests"),
        F.count_distinct("hashed_ip").alias("clients"),
        percent_of_rows(F.col("status") >= ERROR_STATUS).alias("error_pct"),
        F.avg("process_time").alias("avg_ms"),
    )


def menu_demand(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """How often each restaurant's menu of each date is asked for by its dated
    path, and by how many distinct clients.

    All methods and statuses count. Paths with a date that does not exist are
    left out, and ``restaurant`` keeps leading zeros.
    """
    lookups = logs.where(F.col("path").rlike(MENU_PATH))
    req = unique_requests(
        lookups,
        F.regexp_extract("path", MENU_PATH, 1).alias("restaurant"),
        F.regexp_extract("path", MENU_PATH, 2).try_cast("date").alias("menu_date"),
        "hashed_ip", deduplicated=deduplicated,
    )
    # The calendar has no year 0.
    return req.where(F.year("menu_date") > 0).groupBy("restaurant", "menu_date").agg(
        count_rows().alias("requests"), F.count_distinct("hashed_ip").alias("clients")
    )


def client_retention(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Of the clients first seen in a week (starting Monday), how many made
    requests ``weeks_later`` weeks on; 0 is the first week itself.

    Each client collapses to its set of active weeks, which grows with the
    calendar and not with its requests.
    """
    seen = logs.where(F.col("hashed_ip").isNotNull() & F.col("created_at").isNotNull())
    week = F.trunc(F.to_date("created_at"), "week")
    clients = seen.groupBy("hashed_ip").agg(F.collect_set(week).alias("weeks"))
    first = F.array_min("weeks")
    active = clients.select(first.alias("first_week"), F.explode("weeks").alias("week"))
    later = F.expr("datediff(week, first_week) div 7").cast("int")
    return active.groupBy("first_week", later.alias("weeks_later")).agg(count_rows().alias("clients"))


def service_incidents(
    logs: DataFrame, min_share: float = 10, deduplicated: bool = False
) -> DataFrame:
    """Runs of consecutive clock hours in which at least ``min_share`` percent
    of all requests failed (status 500 or above).

    One row per run: its first and last hour, the requests and failures in it,
    and the exact number of distinct clients that met a failure. An hour
    without requests ends a run. Only hourly totals, one row per hour of
    history, are put in order in one task.
    """
    failed = F.coalesce(F.col("status") >= FAILURE_STATUS, F.lit(False))
    hour = hour_bucket("created_at").alias("hour")
    req = unique_requests(
        logs.where(F.col("created_at").isNotNull()), hour, failed.alias("failed"), deduplicated=deduplicated
    )
    hours = req.groupBy("hour").agg(
        count_rows().alias("requests"), F.count_if(F.col("failed")).alias("failures")
    )
    bad = hours.where(100 * F.col("failures") >= min_share * F.col("requests"))
    # Consecutive hours differ from their rank by the same number.
    number = F.datediff(F.to_date("hour"), F.lit("1970-01-01").cast("date")) * 24 + F.hour("hour")
    runs = bad.withColumn("run", number - F.row_number().over(Window.orderBy("hour")))
    hit = (
        logs.where((F.col("status") >= FAILURE_STATUS) & F.col("hashed_ip").isNotNull())
        .select(hour, "hashed_ip")
        .distinct()
        .join(runs.select("hour", "run"), "hour")
        .groupBy("run")
        .agg(F.count_distinct("hashed_ip").alias("clients"))
    )
    totals = runs.groupBy("run").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.sum("requests").alias("requests"), F.sum("failures").alias("failures"),
    )
    return totals.join(hit, "run", "left").select(
        "first_hour", "last_hour", "requests", "failures",
        F.coalesce("clients", F.lit(0)).alias("clients"),
    )
