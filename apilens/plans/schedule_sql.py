"""Independent SQL statement of the due-report decision, for DuckDB."""


def due_reports_sql(now: str) -> str:
    """Due reports at ``now`` ('YYYY-MM-DD HH:MM:SS')."""
    return f"""
SELECT i.report, i.interval_minutes, s.ts AS refreshed_at,
  (s.ts IS NULL OR s.ts + i.interval_minutes * INTERVAL 1 MINUTE <= TIMESTAMP '{now}') AS due
FROM report_intervals i
LEFT JOIN (
  SELECT report,
    CASE WHEN regexp_full_match(refreshed_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
         THEN TRY_CAST(refreshed_at AS TIMESTAMP) END AS ts
  FROM last_refresh
) s ON s.report = i.report
WHERE regexp_full_match(i.report, '[A-Za-z_][A-Za-z0-9_]*')
"""
