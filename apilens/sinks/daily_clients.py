"""Active clients in any span of days, answered from a stored summary of each day.

A day's summary is a HyperLogLog sketch of its clients: a few kB, however many
there are. Sketches of several days merge into one that counts a client once. Merging
a sketch with one of the same clients changes nothing, so a delivery may be added
again, and late requests are simply merged into their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apilens.sinks.versioned import VersionedTable

#: Logarithm of a sketch's size; 14 gives a standard error of 0.8 %.
SKETCH_SIZE = 14


def trailing_periods(days: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """(first_day, last_day): for each row of ``days`` (day) the spans of so many days that end with it."""
    spans = days.select(F.col("day").alias("last_day"), F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    return spans.select(F.date_sub("last_day", F.col("length") - 1).alias("first_day"), "last_day").distinct()


class DailyClients:
    """The summaries, one row per day, in a versioned table. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)
        self.spark = spark

    def read(self) -> DataFrame:
        """(day, clients): the stored sketches."""
        stored = self.table.read()
        return self.spark.createDataFrame([], "day date, clients binary") if stored is None else stored

    def add(self, logs: DataFrame) -> None:
        """Merge the clients of ``logs`` into the summaries of their days; only new rows need to be passed.

        Requests without a time are left out. Those without a client still make their
        day one that had requests.
        """
        new = logs.where(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("day"))
        both = self.read().unionByName(new.agg(F.hll_sketch_agg("hashed_ip", SKETCH_SIZE).alias("clients")))
        self.table.write(both.groupBy("day").agg(F.hll_union_agg("clients").alias("clients")))

    def active(self, periods: DataFrame) -> DataFrame:
        """Estimated distinct clients in each of ``periods`` (first_day, last_day, both included).

        One row per period: last_day, days (its length) and clients. Days without
        requests add nothing.
        """
        every = periods.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        merged = every.join(self.read(), "day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("clients").alias("clients"))
        return merged.select(
            "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"), F.coalesce(F.hll_sketch_estimate("clients"), F.lit(0)).alias("clients")
        )
