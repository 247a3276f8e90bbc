"""Declared schemas of the input tables.

Only the columns a report needs are declared; real tables may carry more and
the readers drop them.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Entities whose row counts a job run records before and after, in column order.
ENTITIES = (
    "regions",
    "restaurants",
    "restaurant_types",
    "menus",
    "meals",
    "categories",
    "dishes",
    "compositions",
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REQUEST_LOGS = _struct(
    ("log_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("hashed_ip", StringType()),
    ("method", StringType()),
    ("path", StringType()),
    ("status", IntegerType()),
    ("api_version", StringType()),
    ("api_key", StringType()),
    ("ratelimit_limit", IntegerType()),
    ("ratelimit_used", IntegerType()),
    ("process_time", IntegerType()),
    ("params", StringType()),
)

TASKS = _struct(
    ("task_id", LongType()),
    ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
    ("requests", IntegerType()),
    *[
        (f"{side}_{entity}", IntegerType())
        for entity in ENTITIES
        for side in ("start", "end")
    ],
)

BUCKETS = _struct(("bucket_id", LongType()))

SESSIONS = _struct(
    ("session_id", StringType()),
    ("website_id", StringType()),
    ("created_at", TimestampNTZType()),
    ("country", StringType()),
    ("city", StringType()),
)

# Every column of a session row; site_sessions copies them all.
SESSIONS_FULL = _struct(
    ("session_id", StringType()),
    ("website_id", StringType()),
    ("created_at", TimestampNTZType()),
    ("hostname", StringType()),
    ("browser", StringType()),
    ("os", StringType()),
    ("device", StringType()),
    ("screen", StringType()),
    ("language", StringType()),
    ("country", StringType()),
    ("subdivision1", StringType()),
    ("city", StringType()),
)

WEBSITES = _struct(
    ("website_id", StringType()),
    ("geo_enabled", BooleanType()),
)

GEO_DATA = _struct(
    ("city", StringType()),
    ("country_code", StringType()),
    ("region", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

GEOCODE_REPLIES = _struct(("query", StringType()), ("body", StringType()))

REPORT_INTERVALS = _struct(("report", StringType()), ("interval_minutes", IntegerType()))

LAST_REFRESH = _struct(("report", StringType()), ("refreshed_at", StringType()))
