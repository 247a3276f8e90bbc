"""Schema-checked Parquet readers for the input tables.

Each reader reads only the file footer to check the schema, so a missing or
mistyped column fails the job before any row is read. Extra columns are dropped
by projection, which lets Spark prune them from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from apilens.sources import schemas

# Stored types that widen to a declared type without losing information.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    LongType: (IntegerType, ShortType, ByteType),
    IntegerType: (ShortType, ByteType),
    DoubleType: (FloatType,),
}


class SchemaMismatch(ValueError):
    """A required input column is missing or has an incompatible type."""


def _compatible(stored: DataType, declared: DataType) -> bool:
    if stored == declared:
        return True
    return isinstance(stored, _WIDENINGS.get(type(declared), ()))


def conform(df: DataFrame, schema: StructType, table: str = "input") -> DataFrame:
    """Check that ``df`` has every column of ``schema`` with a compatible type,
    then project to exactly those columns, widened to the declared types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name)
            if stored[f.name] == f.dataType
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Read a Parquet table at ``path`` and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, table)


def scan_request_logs(spark: SparkSession, path: str) -> DataFrame:
    """The API access log, one row per delivered row (redeliveries included)."""
    return read_table(spark, path, schemas.REQUEST_LOGS, "request_logs")


def scan_tasks(spark: SparkSession, path: str) -> DataFrame:
    """Runs of the menu import job with their entity counters."""
    return read_table(spark, path, schemas.TASKS, "tasks")


def scan_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Rate-limit buckets; only the row count feeds a report."""
    return read_table(spark, path, schemas.BUCKETS, "buckets")


def scan_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Web-analytics sessions, with the columns the geo enrichment needs."""
    return read_table(spark, path, schemas.SESSIONS, "sessions")


def scan_sessions_full(spark: SparkSession, path: str) -> DataFrame:
    """Web-analytics sessions with every client column."""
    return read_table(spark, path, schemas.SESSIONS_FULL, "sessions")


def scan_websites(spark: SparkSession, path: str) -> DataFrame:
    """Tracked websites and whether they feed the geo dimension."""
    return read_table(spark, path, schemas.WEBSITES, "websites")


def scan_geo_data(spark: SparkSession, path: str) -> DataFrame:
    """The stored city -> coordinates dimension."""
    return read_table(spark, path, schemas.GEO_DATA, "geo_data")


def scan_geocode_replies(spark: SparkSession, path: str) -> DataFrame:
    """Recorded geocoder replies, keyed by the exact query text."""
    return read_table(spark, path, schemas.GEOCODE_REPLIES, "geocode_replies")


def scan_report_intervals(spark: SparkSession, path: str) -> DataFrame:
    """The refresh schedule: report name -> minimum age in minutes."""
    return read_table(spark, path, schemas.REPORT_INTERVALS, "report_intervals")


def scan_last_refresh(spark: SparkSession, path: str) -> DataFrame:
    """When each report was last refreshed, as ISO-8601 text."""
    return read_table(spark, path, schemas.LAST_REFRESH, "last_refresh")


class Tables:
    """Locates the input tables under one folder, as ``<root>/<name>.parquet``.

    A deployment with tables elsewhere passes its own paths to the ``scan_*``
    readers instead.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def request_logs(self) -> DataFrame:
        return scan_request_logs(self.spark, self.path("request_logs"))

    def tasks(self) -> DataFrame:
        return scan_tasks(self.spark, self.path("tasks"))

    def buckets(self) -> DataFrame:
        return scan_buckets(self.spark, self.path("buckets"))

    def sessions(self) -> DataFrame:
        return scan_sessions(self.spark, self.path("sessions"))

    def sessions_full(self) -> DataFrame:
        return scan_sessions_full(self.spark, self.path("sessions"))

    def websites(self) -> DataFrame:
        return scan_websites(self.spark, self.path("websites"))

    def geo_data(self) -> DataFrame:
        return scan_geo_data(self.spark, self.path("geo_data"))

    def geocode_replies(self) -> DataFrame:
        return scan_geocode_replies(self.spark, self.path("geocode_replies"))

    def report_intervals(self) -> DataFrame:
        return scan_report_intervals(self.spark, self.path("report_intervals"))

    def last_refresh(self) -> DataFrame:
        return scan_last_refresh(self.spark, self.path("last_refresh"))
