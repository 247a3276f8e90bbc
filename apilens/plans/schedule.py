"""Deciding which reports are due, publishing them, and recording when.

The schedule gives each report a minimum age in minutes; the stamps record
when each was last refreshed. A run publishes the due reports and only then
saves the new stamps, so a run that stops part way saves none and the next
run redoes its reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apilens.functions.columns import ntz_literal
from apilens.sinks.versioned import VersionedTable

# A report name the schedule accepts: a plain identifier.
NAME_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*\z"

# Refresh stamps are ISO-8601 local date-times with an optional fraction.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def parse_stamp(text) -> "F.Column":
    """An ISO-8601 'YYYY-MM-DDTHH:MM:SS[.f]' text as a naive timestamp; NULL
    when the text has another form or is not a real date-time."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(STAMP_PATTERN), t.try_cast("timestamp_ntz"))


def due_reports(intervals: DataFrame, stamps: DataFrame, now: dt.datetime) -> DataFrame:
    """One row per schedule entry with a valid name: its interval, its last
    refresh time (NULL if never or unreadable) and whether it is due at
    ``now``."""
    valid = intervals.where(F.col("report").rlike(NAME_PATTERN))
    last = stamps.select("report", parse_stamp("refreshed_at").alias("refreshed_at"))
    joined = valid.join(last, "report", "left")
    at = ntz_literal(now)
    due = F.col("refreshed_at").isNull() | (
        F.timestamp_add("MINUTE", F.col("interval_minutes"), F.col("refreshed_at")) <= at
    )
    return joined.select("report", "interval_minutes", "refreshed_at", due.alias("due"))


def format_stamp(ts: dt.datetime) -> str:
    return ts.isoformat(timespec="microseconds")


class StampStore:
    """Last-refresh stamps kept as a versioned table of (report, refreshed_at text)."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)
        self.spark = spark

    def create(self, stamps: DataFrame) -> None:
        self.table.write(stamps.select("report", "refreshed_at"))

    def read(self) -> DataFrame:
        df = self.table.read()
        if df is None:
            return self.spark.createDataFrame([], "report string, refreshed_at string")
        return df

    def save(self, refreshed: list[str], at: dt.datetime) -> None:
        """Set the stamp of each refreshed report to ``at``; keep the others."""
        new = self.spark.createDataFrame(
            [(r, format_stamp(at)) for r in refreshed], "report string, refreshed_at string"
        )
        kept = self.read().join(new.select("report"), "report", "left_anti")
        self.table.write(kept.unionByName(new))
