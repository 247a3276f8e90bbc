"""Reports over the API access log.

Input is the conformed ``request_logs`` frame (see ``apilens.sources.tables``).
A log shipper may deliver a row twice with the same ``log_id``; reports that
count requests count each ``log_id`` once (``unique_requests``), while reports
that only take distinct values or extremes read every row, since copies cannot
change them.

"Metered" requests are those that ran under a quota, ``ratelimit_limit >= 0``:
NULL and negative limits are excluded and 0 is kept. Each report keeps its own
filter, exactly as described in its docstring.

Every report takes ``deduplicated=False``; pass True when the frame already
holds one row per ``log_id`` (a log de-duplicated upstream, for example), and
the report skips its de-duplication shuffle. Reports that need no
de-duplication accept the flag too, so every report has the same signature.

Scale notes: removing redeliveries is one hash aggregate (``distinct`` over
the few projected columns) with one shuffle; rows are hash partitioned, so a
hot client or hour does not skew it. The reports then aggregate with partial
+ final hash aggregates. Hour and day keys have a few thousand values at
most, so their final stages are tiny. Exact distinct counts aggregate on
(bucket, client) first, which collapses a hot client to one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apilens.functions.columns import (
    ERROR_STATUS,
    FAST_MS,
    STATUS_PATH,
    TRACKED_STATUSES,
    count_rows,
    day_bucket,
    hour_bucket,
    is_metered,
    param_names,
    percent_of_rows,
)


def single_row_id():
    """The ``id`` column (always 1) of a one-row report."""
    return F.lit(1).cast("int").alias("id")


def unique_requests(
    logs: DataFrame, *columns: str | Column, deduplicated: bool = False
) -> DataFrame:
    """One row per ``log_id``, keeping only it and ``columns``.

    Redelivered rows are exact copies, so removing copies is a ``distinct``
    over the kept columns: a hash aggregate keyed by the whole projected row,
    with no sort. Its map-side partial aggregate collapses copies within each
    task before the shuffle, so even one delivery repeated across a third of
    all rows sends at most one row per map task to its reducer. Columns may
    be expressions (aliased): deriving a short value, such as a flag, before
    the shuffle keeps long strings out of it.
    Pass ``deduplicated=True`` when ``logs`` already holds one row per
    ``log_id``; the frame is then only projected.
    """
    cols = [F.col("log_id")] + [
        F.col(c) if isinstance(c, str) else c
        for c in columns
        if not (isinstance(c, str) and c == "log_id")
    ]
    projected = logs.select(*cols)
    return projected if deduplicated else projected.distinct()


def metered(df: DataFrame) -> DataFrame:
    return df.where(is_metered())


def _single(df: DataFrame, value, name: str) -> DataFrame:
    return df.agg(value.alias(name)).select(single_row_id(), name)


# ---------------------------------------------------------------- single-row metrics


def total_requests(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """All requests ever logged, one row: (id = 1, total)."""
    return _single(unique_requests(logs, deduplicated=deduplicated), count_rows(), "total")


def status_path_requests(
    logs: DataFrame, path: str = STATUS_PATH, deduplicated: bool = False
) -> DataFrame:
    """Metered requests whose path equals ``path`` exactly (case-sensitive)."""
    flag = (F.col("path") == F.lit(path)).alias("on_path")
    req = metered(unique_requests(logs, "ratelimit_limit", flag, deduplicated=deduplicated))
    return _single(req.where(F.col("on_path")), count_rows(), "total")


def unique_ips(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Exact number of distinct non-NULL clients over every row."""
    return _single(logs, F.count_distinct("hashed_ip"), "total")


def status_total(logs: DataFrame, status: int, deduplicated: bool = False) -> DataFrame:
    """Metered requests answered with ``status``, one row: (id = 1, total).

    Filtering before counting lets both predicates reach the Parquet scan.
    """
    req = metered(unique_requests(logs, "ratelimit_limit", "status", deduplicated=deduplicated))
    return _single(req.where(F.col("status") == F.lit(status)), count_rows(), "total")


def status_200(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return status_total(logs, 200, deduplicated)


def status_404(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return status_total(logs, 404, deduplicated)


def status_500(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return status_total(logs, 500, deduplicated)


def status_503(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return status_total(logs, 503, deduplicated)


def requests_with_key(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Metered requests that carried an API key; ``''`` counts as a key."""
    has_key = F.col("api_key").isNotNull().alias("has_key")
    req = metered(unique_requests(logs, "ratelimit_limit", has_key, deduplicated=deduplicated))
    return _single(req, F.count_if(F.col("has_key")), "total")


def max_ratelimit_used(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Peak quota use over every row; may be negative, NULL when none."""
    return _single(logs, F.max("ratelimit_used"), "max_used")


def avg_ratelimit_used(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Mean quota use over requests whose use is non-negative."""
    req = unique_requests(logs, "ratelimit_used", deduplicated=deduplicated)
    req = req.where(F.col("ratelimit_used") >= 0)
    return _single(req, F.avg("ratelimit_used"), "avg_used")


def max_ratelimit_limit(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Largest quota among metered rows; NULL when there are none."""
    return _single(metered(logs), F.max("ratelimit_limit"), "max_limit")


def bucket_count(buckets: DataFrame) -> DataFrame:
    """Number of rate-limit buckets."""
    return _single(buckets, count_rows(), "total")


def distinct_keys(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Exact number of distinct non-NULL API keys among metered rows."""
    return _single(metered(logs), F.count_distinct("api_key"), "total")


def _status_counts(status="status"):
    return [
        F.count_if(F.col(status) == F.lit(code)).alias(f"status_{code}")
        for code in TRACKED_STATUSES
    ]


STATUS_COLUMNS = [f"status_{code}" for code in TRACKED_STATUSES]


def status_breakdown(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row with a count per tracked status code; 0 for an unseen code."""
    req = metered(unique_requests(logs, "ratelimit_limit", "status", deduplicated=deduplicated))
    return req.agg(*_status_counts()).select(single_row_id(), *STATUS_COLUMNS)


def traffic_overview(
    logs: DataFrame, buckets: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """Every single-row metric side by side, each with its own filter.

    The counts that need redeliveries removed share one pass over the unique
    requests; max use and max limit read every row in the same pass (copies
    cannot change an extreme). The two exact distinct counts are separate
    aggregates, because two distinct aggregates in one pass would make Spark
    expand every row.
    """
    req = unique_requests(
        logs, "ratelimit_limit", "ratelimit_used", "status",
        (F.col("path") == F.lit(STATUS_PATH)).alias("on_path"),
        F.col("api_key").isNotNull().alias("has_key"),
        deduplicated=deduplicated,
    )
    m = is_metered()
    counts = req.agg(
        count_rows().alias("total_requests"),
        F.count_if(m & F.col("on_path")).alias("status_path_requests"),
        F.count_if(m & F.col("has_key")).alias("requests_with_key"),
        F.max("ratelimit_used").alias("max_ratelimit_used"),
        F.avg(F.when(F.col("ratelimit_used") >= 0, F.col("ratelimit_used"))).alias(
            "avg_ratelimit_used"
        ),
        F.max(F.when(m, F.col("ratelimit_limit"))).alias("max_ratelimit_limit"),
        *[
            F.count_if(m & (F.col("status") == F.lit(code))).alias(f"status_{code}")
            for code in TRACKED_STATUSES
        ],
    ).select(single_row_id(), "*")
    ips = unique_ips(logs).withColumnRenamed("total", "unique_ips")
    keys = distinct_keys(logs).withColumnRenamed("total", "distinct_keys")
    nb = bucket_count(buckets).withColumnRenamed("total", "bucket_count")
    # Each side is exactly one row with id = 1, so these joins stay one row.
    out = counts.join(ips, "id").join(nb, "id").join(keys, "id")
    return out.select(
        "id",
        "total_requests",
        "status_path_requests",
        "unique_ips",
        "requests_with_key",
        "max_ratelimit_used",
        "avg_ratelimit_used",
        "max_ratelimit_limit",
        "bucket_count",
        "distinct_keys",
        *STATUS_COLUMNS,
    )


# ---------------------------------------------------------------- categorical breakdowns


def requests_by_api_version(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Metered requests per API version; NULL is its own group."""
    req = metered(unique_requests(logs, "ratelimit_limit", "api_version", deduplicated=deduplicated))
    return req.groupBy(F.col("api_version").alias("version")).agg(count_rows().alias("total"))


def requests_by_method(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Metered requests per HTTP method, case-sensitive; NULL is its own group."""
    req = metered(unique_requests(logs, "ratelimit_limit", "method", deduplicated=deduplicated))
    return req.groupBy("method").agg(count_rows().alias("total"))


def param_usage(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests per top-level parameter name, over every request.

    A request contributes each distinct top-level name of its JSON-object
    ``params`` once; other values contribute nothing.
    """
    # Names are short; exploding them before removing copies keeps the
    # (possibly several kB) params text out of the shuffle. Names within one
    # request are already distinct, so (log_id, name) pairs identify them.
    pairs = logs.select("log_id", F.explode(param_names("params")).alias("param"))
    if not deduplicated:
        pairs = pairs.distinct()
    return pairs.groupBy("param").agg(count_rows().alias("total"))


def top_params(logs: DataFrame, k: int = 10, deduplicated: bool = False) -> DataFrame:
    """The ``k`` parameter names used by the most requests.

    Ties are broken by name in code-point order, which makes the report
    deterministic. Spark plans this as a partial aggregate per name followed
    by a bounded top-k (``TakeOrderedAndProject``).
    """
    return param_usage(logs, deduplicated).orderBy(F.desc("total"), F.asc("param")).limit(k)


# ---------------------------------------------------------------- hourly reports


def _hourly(df: DataFrame, *aggs) -> DataFrame:
    return df.groupBy(hour_bucket("created_at").alias("hour")).agg(*aggs)


def hourly_error_rate(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Percent of each hour's requests with status >= 400; NULL status counts
    in the denominator only."""
    req = unique_requests(logs, "created_at", "status", deduplicated=deduplicated)
    return _hourly(req, percent_of_rows(F.col("status") >= ERROR_STATUS).alias("error_pct"))


def hourly_requests(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests per clock hour; a NULL timestamp forms a NULL hour."""
    req = unique_requests(logs, "created_at", deduplicated=deduplicated)
    return _hourly(req, count_rows().alias("requests"))


def hourly_unique_visitors(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Exact distinct clients per clock hour; 0 for an hour with none."""
    return _hourly(logs, F.count_distinct("hashed_ip").alias("visitors"))


def hourly_ratelimit_used(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Mean quota use of metered requests per hour, negative use included."""
    req = metered(
        unique_requests(
            logs, "created_at", "ratelimit_limit", "ratelimit_used", deduplicated=deduplicated
        )
    )
    return _hourly(req, F.avg("ratelimit_used").alias("avg_used"))


def hourly_process_time(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Mean latency (ms) of metered requests per hour."""
    req = metered(
        unique_requests(
            logs, "created_at", "ratelimit_limit", "process_time", deduplicated=deduplicated
        )
    )
    return _hourly(req, F.avg("process_time").alias("avg_ms"))


def hourly_under_200ms(
    logs: DataFrame, threshold_ms: int = FAST_MS, deduplicated: bool = False
) -> DataFrame:
    """Percent of each hour's requests served in strictly under ``threshold_ms``."""
    req = unique_requests(logs, "created_at", "process_time", deduplicated=deduplicated)
    return _hourly(req, percent_of_rows(F.col("process_time") < threshold_ms).alias("fast_pct"))


def hourly_traffic_summary(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per hour with requests, error rate, visitors, fast share, mean
    quota use and mean latency, each under its own report's filter.

    The counts come from one pass over the unique requests, projected to
    short columns. Visitors come from (hour, client) pairs of the raw log,
    which partial aggregation shrinks before the shuffle and which need no
    de-duplication. Both sides have one row per hour and are joined on it.
    """
    req = unique_requests(
        logs, hour_bucket("created_at").alias("hour"), "status", "process_time",
        "ratelimit_limit", "ratelimit_used", deduplicated=deduplicated,
    )
    m = is_metered()
    counts = req.groupBy("hour").agg(
        count_rows().alias("requests"),
        percent_of_rows(F.col("status") >= ERROR_STATUS).alias("error_pct"),
        percent_of_rows(F.col("process_time") < FAST_MS).alias("fast_pct"),
        F.avg(F.when(m, F.col("ratelimit_used"))).alias("avg_used"),
        F.avg(F.when(m, F.col("process_time"))).alias("avg_ms"),
    )
    visitors = hourly_unique_visitors(logs).withColumnRenamed("hour", "v_hour")
    joined = counts.join(visitors, counts["hour"].eqNullSafe(visitors["v_hour"]), "left")
    return joined.select(
        "hour", "requests", "error_pct",
        F.coalesce(F.col("visitors"), F.lit(0)).alias("visitors"),
        "fast_pct", "avg_used", "avg_ms",
    )


def _hour_of_day(df: DataFrame, agg) -> DataFrame:
    """Per hour of day (0-23) over all history, at most 24 rows: hours
    ascending, the NULL hour last."""
    return (
        df.groupBy(F.hour("created_at").alias("hour_of_day"))
        .agg(agg.alias("total"))
        .orderBy(F.asc_nulls_last("hour_of_day"))
        .limit(24)
    )


def hour_of_day_requests(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Metered requests per hour of the day, over the whole history."""
    req = metered(unique_requests(logs, "created_at", "ratelimit_limit", deduplicated=deduplicated))
    return _hour_of_day(req, count_rows())


def hour_of_day_unique_ips(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Exact distinct clients of metered rows per hour of the day."""
    return _hour_of_day(metered(logs), F.count_distinct("hashed_ip"))


# ---------------------------------------------------------------- daily status reports


def daily_status(logs: DataFrame, status: int, deduplicated: bool = False) -> DataFrame:
    """Metered requests answered with ``status`` per day; days without any
    have no row."""
    req = metered(unique_requests(logs, "created_at", "ratelimit_limit", "status", deduplicated=deduplicated))
    return (
        req.where(F.col("status") == F.lit(status))
        .groupBy(day_bucket("created_at").alias("day"))
        .agg(count_rows().alias("total"))
    )


def daily_status_200(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return daily_status(logs, 200, deduplicated)


def daily_status_302(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return daily_status(logs, 302, deduplicated)


def daily_status_400(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return daily_status(logs, 400, deduplicated)


def daily_status_404(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return daily_status(logs, 404, deduplicated)


def daily_status_405(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return daily_status(logs, 405, deduplicated)


def daily_status_429(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return daily_status(logs, 429, deduplicated)


def daily_status_500(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return daily_status(logs, 500, deduplicated)


def daily_status_503(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    return daily_status(logs, 503, deduplicated)


def daily_status_breakdown(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per day, the tracked status counts of metered requests side by side."""
    req = metered(unique_requests(logs, "created_at", "ratelimit_limit", "status", deduplicated=deduplicated))
    return (
        req.where(F.col("status").isin(*TRACKED_STATUSES))
        .groupBy(day_bucket("created_at").alias("day"))
        .agg(*_status_counts())
    )


def daily_quota_exhaustion(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Metered requests per API key and day, how many were turned away for an
    exhausted quota (429), and their percentage. '' counts as a key."""
    req = metered(
        unique_requests(logs, "created_at", "ratelimit_limit", "status", "api_key", deduplicated=deduplicated)
    ).where(F.col("api_key").isNotNull())
    turned_away = F.coalesce(F.col("status") == 429, F.lit(False))
    return req.groupBy("api_key", day_bucket("created_at").alias("day")).agg(
        count_rows().alias("requests"),
        F.count_if(turned_away).alias("exhausted"),
        percent_of_rows(turned_away).alias("exhausted_pct"),
    )


# ---------------------------------------------------------------- health path and latency


def status_path_variants(
    logs: DataFrame, path: str = STATUS_PATH, deduplicated: bool = False
) -> DataFrame:
    """Metered requests per spelling of the health path: every path that is
    ``path`` once trailing slashes are removed and case is folded, such as
    '/v1/status/' or '/V1/status'. Shows how many health checks the exact-path
    report leaves out; the exact spelling is one of the rows.
    """
    norm = F.lower(F.regexp_replace(F.col("path"), "/+$", ""))
    req = metered(
        unique_requests(logs, "ratelimit_limit", "path", deduplicated=deduplicated)
    ).where(norm == F.lit(path.lower().rstrip("/")))
    return req.groupBy("path").agg(count_rows().alias("total"))


# Percentiles of the latency report and the accuracy of their sketch.
LATENCY_PERCENTILES = (0.5, 0.95, 0.99)
PERCENTILE_ACCURACY = 10000


def hourly_latency_percentiles(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """p50, p95 and p99 latency (ms) of metered requests per clock hour.

    Each is Spark's ``percentile_approx``: the smallest latency such that at
    least that share of the hour's latencies are at or below it, within a
    rank error of 1/10000 of the hour's requests, computed from a bounded
    sketch per group. NULL latencies are ignored; an hour whose metered
    requests all lack a latency has NULL percentiles.
    """
    req = metered(
        unique_requests(
            logs, "created_at", "ratelimit_limit", "process_time", deduplicated=deduplicated
        )
    )
    q = F.percentile_approx("process_time", list(LATENCY_PERCENTILES), PERCENTILE_ACCURACY)
    return (
        req.groupBy(hour_bucket("created_at").alias("hour"))
        .agg(q.alias("q"))
        .select(
            "hour",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p95_ms"),
            F.col("q")[2].alias("p99_ms"),
        )
    )


# ---------------------------------------------------------------- busiest clients

# Sub-groups a day's clients are split into before ranking.
RANK_BUCKETS = 64


def daily_top_clients(
    logs: DataFrame, k: int = 5, deduplicated: bool = False, buckets: int = RANK_BUCKETS
) -> DataFrame:
    """The ``k`` clients with the most requests per day (rank 1 = busiest;
    ties by client in code-point order), over every request with a client.
    Spots scrapers, proxies and monitors.

    Ranking a whole day in one window would put all of the day's clients in
    one task. Instead each (day, client) count is ranked within one of
    ``buckets`` hash sub-groups of the day, only each sub-group's top ``k``
    is kept, and the day's final ranking reads at most ``buckets x k`` rows.
    The day's top ``k`` is always among the sub-groups' top ``k``, so the
    answer is exact.
    """
    req = unique_requests(logs, "created_at", "hashed_ip", deduplicated=deduplicated)
    counts = (
        req.where(F.col("hashed_ip").isNotNull())
        .groupBy(day_bucket("created_at").alias("day"), "hashed_ip")
        .agg(count_rows().alias("requests"))
        .withColumn("_bucket", F.pmod(F.xxhash64("hashed_ip"), F.lit(buckets)))
    )
    order = [F.desc("requests"), F.asc("hashed_ip")]
    local = Window.partitionBy("day", "_bucket").orderBy(*order)
    kept = counts.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("day").orderBy(*order)
    return (
        kept.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "hashed_ip", "requests")
    )
