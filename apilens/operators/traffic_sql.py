"""Independent SQL statements of the access-log reports, for DuckDB.

Tests run each statement over the same Parquet tables (registered as views
under their table names) and compare the rows with the Spark report.
"""

# Requests with redelivered copies removed; a copy is identical to its original.
_REQUESTS = "WITH requests AS (SELECT DISTINCT ON (log_id) * FROM request_logs) "
_METERED = _REQUESTS + ", metered AS (SELECT * FROM requests WHERE ratelimit_limit >= 0) "

TOTAL_REQUESTS = _REQUESTS + "SELECT 1::INTEGER AS id, count(*)::BIGINT AS total FROM requests"

STATUS_PATH_REQUESTS = (
    _METERED
    + "SELECT 1::INTEGER AS id, count(*) FILTER (WHERE path = '/v1/status')::BIGINT AS total FROM metered"
)

UNIQUE_IPS = "SELECT 1::INTEGER AS id, count(DISTINCT hashed_ip)::BIGINT AS total FROM request_logs"


def status_total_sql(code: int) -> str:
    return (
        _METERED
        + f"SELECT 1::INTEGER AS id, count(*) FILTER (WHERE status = {code})::BIGINT AS total FROM metered"
    )


STATUS_200 = status_total_sql(200)
STATUS_404 = status_total_sql(404)
STATUS_500 = status_total_sql(500)
STATUS_503 = status_total_sql(503)

REQUESTS_WITH_KEY = _METERED + "SELECT 1::INTEGER AS id, count(api_key)::BIGINT AS total FROM metered"

MAX_RATELIMIT_USED = "SELECT 1::INTEGER AS id, max(ratelimit_used) AS max_used FROM request_logs"

AVG_RATELIMIT_USED = (
    _REQUESTS
    + "SELECT 1::INTEGER AS id, CAST(sum(ratelimit_used) AS DOUBLE) / count(ratelimit_used) AS avg_used "
    "FROM requests WHERE ratelimit_used >= 0"
)

MAX_RATELIMIT_LIMIT = (
    "SELECT 1::INTEGER AS id, max(ratelimit_limit) AS max_limit FROM request_logs WHERE ratelimit_limit >= 0"
)

BUCKET_COUNT = "SELECT 1::INTEGER AS id, count(*)::BIGINT AS total FROM buckets"

DISTINCT_KEYS = (
    "SELECT 1::INTEGER AS id, count(DISTINCT api_key)::BIGINT AS total FROM request_logs "
    "WHERE ratelimit_limit >= 0"
)

_CODES = (200, 302, 400, 404, 405, 429, 500, 503)
_CODE_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE status = {c})::BIGINT AS status_{c}" for c in _CODES
)

STATUS_BREAKDOWN = _METERED + f"SELECT 1::INTEGER AS id, {_CODE_COUNTS} FROM metered"

TRAFFIC_OVERVIEW = f"""
SELECT 1::INTEGER AS id,
  (SELECT total FROM ({TOTAL_REQUESTS})) AS total_requests,
  (SELECT total FROM ({STATUS_PATH_REQUESTS})) AS status_path_requests,
  (SELECT total FROM ({UNIQUE_IPS})) AS unique_ips,
  (SELECT total FROM ({REQUESTS_WITH_KEY})) AS requests_with_key,
  (SELECT max_used FROM ({MAX_RATELIMIT_USED})) AS max_ratelimit_used,
  (SELECT avg_used FROM ({AVG_RATELIMIT_USED})) AS avg_ratelimit_used,
  (SELECT max_limit FROM ({MAX_RATELIMIT_LIMIT})) AS max_ratelimit_limit,
  (SELECT total FROM ({BUCKET_COUNT})) AS bucket_count,
  (SELECT total FROM ({DISTINCT_KEYS})) AS distinct_keys,
  {", ".join(f"(SELECT status_{c} FROM ({STATUS_BREAKDOWN})) AS status_{c}" for c in _CODES)}
"""

REQUESTS_BY_API_VERSION = (
    _METERED + "SELECT api_version AS version, count(*)::BIGINT AS total FROM metered GROUP BY api_version"
)

REQUESTS_BY_METHOD = _METERED + "SELECT method, count(*)::BIGINT AS total FROM metered GROUP BY method"

# Names of JSON-object params; other JSON values and invalid text give nothing.
_PARAM_COUNTS = (
    _REQUESTS
    + """, objects AS (
  SELECT list_distinct(json_keys(params)) AS names FROM requests
  WHERE json_valid(params) AND CASE WHEN json_valid(params) THEN json_type(params) END = 'OBJECT'
), names AS (SELECT unnest(names) AS param FROM objects)
SELECT param, count(*)::BIGINT AS total FROM names GROUP BY param"""
)

TOP_PARAMS = f"SELECT * FROM ({_PARAM_COUNTS}) ORDER BY total DESC, param ASC LIMIT 10"

_HOUR = "date_trunc('hour', created_at)"
_DAY = "date_trunc('day', created_at)"

HOURLY_ERROR_RATE = (
    _REQUESTS
    + f"SELECT {_HOUR} AS hour, 100.0::DOUBLE * count(*) FILTER (WHERE status >= 400) / count(*) AS error_pct "
    "FROM requests GROUP BY 1"
)

HOURLY_REQUESTS = _REQUESTS + f"SELECT {_HOUR} AS hour, count(*)::BIGINT AS requests FROM requests GROUP BY 1"

HOURLY_UNIQUE_VISITORS = (
    f"SELECT {_HOUR} AS hour, count(DISTINCT hashed_ip)::BIGINT AS visitors FROM request_logs GROUP BY 1"
)

HOURLY_RATELIMIT_USED = (
    _METERED
    + f"SELECT {_HOUR} AS hour, CAST(sum(ratelimit_used) AS DOUBLE) / count(ratelimit_used) AS avg_used "
    "FROM metered GROUP BY 1"
)

HOURLY_PROCESS_TIME = (
    _METERED
    + f"SELECT {_HOUR} AS hour, CAST(sum(process_time) AS DOUBLE) / count(process_time) AS avg_ms "
    "FROM metered GROUP BY 1"
)

HOURLY_UNDER_200MS = (
    _REQUESTS
    + f"SELECT {_HOUR} AS hour, 100.0::DOUBLE * count(*) FILTER (WHERE process_time < 200) / count(*) AS fast_pct "
    "FROM requests GROUP BY 1"
)

HOURLY_TRAFFIC_SUMMARY = f"""
SELECT r.hour, r.requests, e.error_pct, v.visitors, f.fast_pct, u.avg_used, p.avg_ms
FROM ({HOURLY_REQUESTS}) r
JOIN ({HOURLY_ERROR_RATE}) e ON e.hour IS NOT DISTINCT FROM r.hour
JOIN ({HOURLY_UNIQUE_VISITORS}) v ON v.hour IS NOT DISTINCT FROM r.hour
JOIN ({HOURLY_UNDER_200MS}) f ON f.hour IS NOT DISTINCT FROM r.hour
LEFT JOIN ({HOURLY_RATELIMIT_USED}) u ON u.hour IS NOT DISTINCT FROM r.hour
LEFT JOIN ({HOURLY_PROCESS_TIME}) p ON p.hour IS NOT DISTINCT FROM r.hour
"""

HOUR_OF_DAY_REQUESTS = (
    _METERED
    + "SELECT CAST(hour(created_at) AS INTEGER) AS hour_of_day, count(*)::BIGINT AS total FROM metered "
    "GROUP BY 1 ORDER BY 1 ASC NULLS LAST LIMIT 24"
)

HOUR_OF_DAY_UNIQUE_IPS = (
    "SELECT CAST(hour(created_at) AS INTEGER) AS hour_of_day, count(DISTINCT hashed_ip)::BIGINT AS total "
    "FROM request_logs WHERE ratelimit_limit >= 0 GROUP BY 1 ORDER BY 1 ASC NULLS LAST LIMIT 24"
)


def daily_status_sql(code: int) -> str:
    return (
        _METERED
        + f"SELECT {_DAY} AS day, count(*)::BIGINT AS total FROM metered WHERE status = {code} GROUP BY 1"
    )


DAILY_STATUS_200 = daily_status_sql(200)
DAILY_STATUS_302 = daily_status_sql(302)
DAILY_STATUS_400 = daily_status_sql(400)
DAILY_STATUS_404 = daily_status_sql(404)
DAILY_STATUS_405 = daily_status_sql(405)
DAILY_STATUS_429 = daily_status_sql(429)
DAILY_STATUS_500 = daily_status_sql(500)
DAILY_STATUS_503 = daily_status_sql(503)

DAILY_STATUS_BREAKDOWN = (
    _METERED
    + f"SELECT {_DAY} AS day, {_CODE_COUNTS} FROM metered "
    f"WHERE status IN {_CODES} GROUP BY 1"
)

DUPLICATE_LOG_IDS = (
    "SELECT log_id, count(*)::BIGINT AS copies FROM request_logs WHERE log_id IS NOT NULL "
    "GROUP BY log_id HAVING count(*) > 1"
)

STATUS_PATH_VARIANTS = (
    _METERED
    + "SELECT path, count(*)::BIGINT AS total FROM metered "
    "WHERE lower(regexp_replace(path, '/+$', '')) = '/v1/status' GROUP BY path"
)

DAILY_TOP_CLIENTS = (
    _REQUESTS
    + """, counts AS (
  SELECT date_trunc('day', created_at) AS day, hashed_ip, count(*)::BIGINT AS requests
  FROM requests WHERE hashed_ip IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, hashed_ip ASC) AS INTEGER) AS rank,
    hashed_ip, requests
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 5"""
)
