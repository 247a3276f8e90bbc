"""Independent SQL statements (DuckDB) of the usage reports."""

_REQUESTS = "WITH requests AS (SELECT DISTINCT * FROM request_logs)"

ENDPOINT_USAGE = (
    _REQUESTS
    + r"""
SELECT array_to_string(list_transform(string_split(path, '/'), lambda p: CASE
    WHEN regexp_full_match(p, '[0-9]+') THEN '{id}'
    WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN '{date}' ELSE p END), '/') AS endpoint,
  count(*) AS requests, count(DISTINCT hashed_ip) AS clients,
  100.0::DOUBLE * count(*) FILTER (status >= 400) / count(*) AS error_pct, avg(process_time) AS avg_ms
FROM requests WHERE ratelimit_limit >= 0 GROUP BY 1"""
)

MENU_DEMAND = (
    _REQUESTS
    + r""", lookups AS (
  SELECT string_split(path, '/') AS parts, hashed_ip FROM requests
  WHERE regexp_full_match(path, '/v1/restaurants/[0-9]+/menu/[0-9]{4}-[0-9]{2}-[0-9]{2}/?')
)
SELECT parts[4] AS restaurant, try_cast(parts[6] AS DATE) AS menu_date,
  count(*) AS requests, count(DISTINCT hashed_ip) AS clients
FROM lookups WHERE try_cast(parts[6] AS DATE) IS NOT NULL GROUP BY 1, 2"""
)

CLIENT_RETENTION = """
WITH active AS (
  SELECT DISTINCT hashed_ip, date_trunc('week', created_at)::DATE AS week
  FROM request_logs WHERE hashed_ip IS NOT NULL AND created_at IS NOT NULL
), first AS (SELECT hashed_ip, min(week) AS first_week FROM active GROUP BY 1)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS clients
FROM active JOIN first USING (hashed_ip) GROUP BY 1, 2"""

SERVICE_INCIDENTS = (
    _REQUESTS
    + """, hours AS (
  SELECT date_trunc('hour', created_at) AS hour, count(*) AS requests, count(*) FILTER (status >= 500) AS failures
  FROM requests WHERE created_at IS NOT NULL GROUP BY 1
), bad AS (SELECT * FROM hours WHERE failures * 10 >= requests),
marked AS (
  SELECT *, coalesce(hour - lag(hour) OVER (ORDER BY hour) <> INTERVAL 1 HOUR, true) AS opens FROM bad
), runs AS (SELECT *, sum(opens::INT) OVER (ORDER BY hour) AS run FROM marked),
totals AS (
  SELECT run, min(hour) AS first_hour, max(hour) AS last_hour,
    sum(requests)::BIGINT AS requests, sum(failures)::BIGINT AS failures
  FROM runs GROUP BY run
)
SELECT first_hour, last_hour, requests, failures, (
  SELECT count(DISTINCT hashed_ip) FROM request_logs l
  WHERE status >= 500 AND l.created_at >= first_hour AND l.created_at < last_hour + INTERVAL 1 HOUR
) AS clients FROM totals"""
)

CLIENT_VISITS = (
    _REQUESTS
    + """, marked AS (
  SELECT hashed_ip, created_at, log_id,
    coalesce(created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM requests WHERE hashed_ip IS NOT NULL AND created_at IS NOT NULL
  WINDOW w AS (PARTITION BY hashed_ip ORDER BY created_at, log_id)
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY hashed_ip ORDER BY created_at, log_id) AS visit FROM marked
)
SELECT hashed_ip, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS requests
FROM numbered GROUP BY hashed_ip, visit"""
)

DATA_AGE_AT_REQUEST = (
    _REQUESTS
    + """, imports AS (
  SELECT DISTINCT finished_at FROM tasks WHERE started_at IS NOT NULL AND finished_at IS NOT NULL
), aged AS (
  SELECT r.created_at, date_diff('microsecond', i.finished_at, r.created_at) / 1e6 AS age
  FROM requests r ASOF LEFT JOIN imports i ON r.created_at >= i.finished_at
  WHERE r.created_at IS NOT NULL
)
SELECT date_trunc('hour', created_at) AS hour, count(*) AS requests, avg(age) AS avg_age_s, max(age) AS max_age_s
FROM aged GROUP BY 1"""
)

REQUESTS_DURING_IMPORTS = (
    _REQUESTS
    + """, marked AS (
  SELECT r.*, EXISTS (
    SELECT 1 FROM tasks t WHERE t.started_at <= r.created_at AND r.created_at < t.finished_at
  ) AS during_import
  FROM requests r WHERE ratelimit_limit >= 0 AND created_at IS NOT NULL
)
SELECT CAST(hour(created_at) AS INTEGER) AS hour_of_day, during_import, count(*) AS requests, avg(process_time) AS avg_ms
FROM marked GROUP BY 1, 2"""
)

RELATED_RESTAURANTS = r"""
WITH known AS (
  SELECT DISTINCT hashed_ip, string_split(path, '/')[4] AS restaurant FROM request_logs
  WHERE hashed_ip IS NOT NULL AND regexp_full_match(path, '/v[12]/restaurants/[0-9]+(/(.|\n)*)?')
), sizes AS (SELECT restaurant, count(*) AS clients FROM known GROUP BY 1),
pairs AS (
  SELECT a.restaurant, b.restaurant AS related, count(*) AS shared
  FROM known a JOIN known b ON a.hashed_ip = b.hashed_ip AND a.restaurant <> b.restaurant GROUP BY 1, 2
), rated AS (
  SELECT pairs.*, shared::DOUBLE / (a.clients + b.clients - shared) AS similarity
  FROM pairs JOIN sizes a ON a.restaurant = pairs.restaurant JOIN sizes b ON b.restaurant = related
)
SELECT restaurant, CAST(row_number() OVER w AS INTEGER) AS position, related, shared, similarity FROM rated
WINDOW w AS (PARTITION BY restaurant ORDER BY similarity DESC, shared DESC, related)
QUALIFY position <= 10"""
