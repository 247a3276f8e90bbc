"""Independent SQL statements of the job-run reports, for DuckDB."""

_ENTITIES = (
    "regions", "restaurants", "restaurant_types", "menus",
    "meals", "categories", "dishes", "compositions",
)

_DONE = "WITH done AS (SELECT * FROM tasks WHERE started_at IS NOT NULL AND finished_at IS NOT NULL) "

COMPLETED_TASKS = "SELECT * FROM tasks WHERE started_at IS NOT NULL AND finished_at IS NOT NULL"

DAILY_TASK_DURATION = (
    _DONE
    + "SELECT date_trunc('day', started_at) AS day, "
    "avg(CAST(date_diff('microsecond', started_at, finished_at) AS DOUBLE)) / 1e6 AS avg_seconds "
    "FROM done GROUP BY 1"
)

DAILY_TASK_REQUESTS = (
    _DONE + "SELECT CAST(finished_at AS DATE) AS date, sum(requests)::BIGINT AS requests FROM done GROUP BY 1"
)

DAILY_TASK_COUNT = _DONE + "SELECT CAST(finished_at AS DATE) AS date, count(*)::BIGINT AS tasks FROM done GROUP BY 1"

_DELTAS = ", ".join(
    f"sum(CAST(end_{e} AS BIGINT) - CAST(start_{e} AS BIGINT))::BIGINT AS {e}" for e in _ENTITIES
)

DAILY_TASK_DELTAS = _DONE + f"SELECT CAST(finished_at AS DATE) AS date, {_DELTAS} FROM done GROUP BY 1"

DAILY_TASK_SUMMARY = f"""
SELECT c.date, c.tasks, r.requests, {", ".join("d." + e for e in _ENTITIES)}
FROM ({DAILY_TASK_COUNT}) c
JOIN ({DAILY_TASK_REQUESTS}) r ON r.date = c.date
JOIN ({DAILY_TASK_DELTAS}) d ON d.date = c.date
"""
