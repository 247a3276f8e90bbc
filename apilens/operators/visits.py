"""Visits of API clients: runs of requests without a long pause.

Requests of one client in the same stretch of time, as long as the allowed pause,
always belong to the same visit. So requests are first added up per client and
stretch, in a hash aggregate with map-side combine, and only these sums are put in
order. A client with a large share of all requests has no more of them than the
calendar has stretches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apilens.functions.columns import col_of, count_rows
from apilens.operators.traffic import unique_requests

IDLE = dt.timedelta(minutes=30)
MICROSECOND = dt.timedelta(microseconds=1)


def micros(time: str | Column) -> Column:
    """Microseconds from 1970 to a naive timestamp, as a long."""
    return F.timestamp_diff("MICROSECOND", F.expr("timestamp_ntz'1970-01-01 00:00:00'"), col_of(time))


def stretch_of(time: str | Column, length: dt.timedelta) -> Column:
    """Number of the stretch of time, counted from 1970, that a naive timestamp falls in."""
    return F.floor(micros(time) / F.lit(length // MICROSECOND))


def numbered_visits(sums: DataFrame, idle: dt.timedelta) -> DataFrame:
    """Add ``visit``, a number within the client, to one row per client and stretch of length ``idle``.

    ``first`` and ``last`` are the times of the first and last request in the stretch.
    """
    in_turn = Window.partitionBy("hashed_ip").orderBy("first")
    pause = micros("first") - micros(F.lag("last").over(in_turn))
    marked = sums.withColumn("opens", F.coalesce(pause > idle // MICROSECOND, F.lit(True)).cast("long"))
    return marked.withColumn("visit", F.sum("opens").over(in_turn)).drop("opens")


def client_visits(logs: DataFrame, idle: dt.timedelta = IDLE, deduplicated: bool = False) -> DataFrame:
    """Visits of each client: its longest runs of requests at most ``idle`` apart.

    One row per visit: hashed_ip, started_at and ended_at (times of its first and last
    request) and requests. Requests without a client or a time are left out. Order
    of arrival doesn't matter, and a visit may go on for days.
    """
    known = logs.where(F.col("hashed_ip").isNotNull() & F.col("created_at").isNotNull())
    req = unique_requests(known, "hashed_ip", "created_at", deduplicated=deduplicated)
    sums = req.groupBy("hashed_ip", stretch_of("created_at", idle).alias("stretch")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), count_rows().alias("requests")
    )
    visits = numbered_visits(sums, idle)
    return visits.groupBy("hashed_ip", "visit").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("requests").alias("requests")
    ).drop("visit")
