"""Keeping stored reports current by merging newly arrived rows.

A stored report is a versioned table whose metadata records ``through``: the
arrival time (``received_at`` for the log, ``finished_at`` for runs) before
which every row is already counted. A merge aggregates only rows at or after
both that bound and the caller's cutoff, adds the partial counts to the
stored ones (a full outer join on the key, NULL keys matching each other),
and writes the result as a new version with the bound moved past the merged
rows. A second merge with nothing new writes nothing, so repeating a run
changes nothing.

Only additive reports can be merged this way: counts and sums. Means,
percentages and distinct counts do not add up across slices.

Scale notes: the new slice is read with a pushed-down filter on its arrival
column, so a merge reads only the new rows (plus row-group statistics). The
join is between two small aggregates keyed by hour, day or version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apilens.functions.columns import ntz_literal
from apilens.operators import jobs, traffic
from apilens.sinks.versioned import VersionedTable

_EPSILON = dt.timedelta(microseconds=1)


def add_nullable(a: Column, b: Column) -> Column:
    """a + b where a missing side adds nothing: NULL + v = v, NULL + NULL = NULL."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def merge_additive(stored: DataFrame, delta: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``delta``'s values to ``stored``'s by ``key`` and insert new keys."""
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in [key, *columns]])
    d = delta.select(*[F.col(c).alias(f"d_{c}") for c in [key, *columns]])
    joined = s.join(d, F.col(f"s_{key}").eqNullSafe(F.col(f"d_{key}")), "full_outer")
    in_s = F.col(f"s_{key}").isNotNull() | F.col(f"s_{columns[0]}").isNotNull()
    key_col = F.when(in_s, F.col(f"s_{key}")).otherwise(F.col(f"d_{key}"))
    return joined.select(
        key_col.alias(key),
        *[add_nullable(F.col(f"s_{c}"), F.col(f"d_{c}")).alias(c) for c in columns],
    )


@dataclass(frozen=True)
class Additive:
    """A report that can be maintained by merging: how to compute it over a
    slice of rows, its key, its additive columns, and its arrival column."""

    build: Callable[[DataFrame], DataFrame]
    key: str
    columns: list[str]
    arrival: str
    slice_rows: Callable[[DataFrame], DataFrame] = lambda df: df


HOURLY_REQUESTS = Additive(traffic.hourly_requests, "hour", ["requests"], "received_at")
DAILY_STATUS_BREAKDOWN = Additive(
    traffic.daily_status_breakdown, "day", list(traffic.STATUS_COLUMNS), "received_at"
)
REQUESTS_BY_API_VERSION = Additive(traffic.requests_by_api_version, "version", ["total"], "received_at")
DAILY_TASK_SUMMARY = Additive(
    jobs.daily_task_summary, "date", jobs.SUMMARY_COLUMNS[1:], "finished_at", jobs.completed_tasks
)


class IncrementalReport:
    def __init__(self, spark: SparkSession, root: str, spec: Additive):
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.spec = spec

    def _through(self) -> dt.datetime | None:
        text = self.table.metadata().get("through")
        return dt.datetime.fromisoformat(text) if text else None

    def initialize(self, rows: DataFrame, cutoff: dt.datetime) -> None:
        """Store the report over the rows that arrived before ``cutoff``."""
        earlier = self.spec.slice_rows(rows).where(F.col(self.spec.arrival) < ntz_literal(cutoff))
        self.table.write(self.spec.build(earlier), {"through": cutoff.isoformat()})

    def read(self) -> DataFrame | None:
        return self.table.read()

    def merge(self, rows: DataFrame, cutoff: dt.datetime) -> DataFrame:
        """Merge the rows that arrived at or after the stored bound; returns the
        stored report after the merge. ``cutoff`` is the bound of a table that
        stores none: a later one never skips rows that no merge has seen."""
        lower = self._through() or cutoff
        arrival = F.col(self.spec.arrival)
        new = self.spec.slice_rows(rows).where(arrival >= ntz_literal(lower))
        last = new.agg(F.max(arrival)).first()[0]
        if last is None:
            return self.table.read()
        partial = self.spec.build(new)
        stored = self.table.read()
        merged = merge_additive(stored, partial, self.spec.key, self.spec.columns)
        # The new version goes to its own folder, so the current one can be
        # read while it is written.
        self.table.write(merged, {"through": (last + _EPSILON).isoformat()})
        return self.table.read()
