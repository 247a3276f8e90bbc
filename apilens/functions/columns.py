"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time buckets are computed from the fields of a naive
(``timestamp_ntz``) value, so they never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP status codes tracked side by side in the status breakdowns.
TRACKED_STATUSES = (200, 302, 400, 404, 405, 429, 500, 503)

# Path of the health endpoint counted by the status-path report.
STATUS_PATH = "/v1/status"

# Latency, in ms, under which a request counts as fast.
FAST_MS = 200

# Status at or above which a response counts as an error.
ERROR_STATUS = 400


def ntz_literal(value: dt.datetime) -> Column:
    """A naive timestamp literal. Built from ISO text, so neither the Python
    process's zone nor the session zone shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(c: str | Column) -> Column:
    """Truncate a naive timestamp to the start of its hour (``timestamp_ntz``)."""
    c = col_of(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def day_bucket(c: str | Column) -> Column:
    """Truncate a naive timestamp to midnight, kept as ``timestamp_ntz``."""
    return F.to_date(col_of(c)).cast("timestamp_ntz")


def date_of(c: str | Column) -> Column:
    """The calendar date of a naive timestamp."""
    return F.to_date(col_of(c))


def is_metered(limit: str | Column = "ratelimit_limit") -> Column:
    """Requests that ran under a quota: a non-negative limit (NULL is excluded)."""
    return col_of(limit) >= 0


def percent_of_rows(condition: Column) -> Column:
    """100 x (rows meeting ``condition``) / (all rows), as a double.

    Rows where the condition is NULL count in the denominator only.
    """
    return F.lit(100.0) * F.count_if(condition) / F.count(F.lit(1))


def count_rows() -> Column:
    return F.count(F.lit(1))


def is_json(text: str | Column) -> Column:
    """Whether a text is one JSON value by the strict rules, with nothing after it.

    Spark's JSON reader takes the first value and single quotes too. As the only
    element of an array, and as the only member of an object, the text must fill
    its place entirely.
    """
    t = col_of(text)
    alone = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    member = F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}")))
    return F.coalesce((F.size(alone) == 1) & (F.size(member) == 1), F.lit(False))


def param_names(params: str | Column) -> Column:
    """Distinct top-level key names of a JSON object held as text.

    NULL when the text is NULL, not JSON, or a JSON value other than an object;
    an empty array for ``{}``. Names come back decoded.
    """
    p = col_of(params)
    return F.when(is_json(p), F.array_distinct(F.json_object_keys(p)))
