"""The clean request log: every request once, split by the day it was made.

Deliveries are appended, never rewritten: an append first leaves out requests
that the store already holds for the days it touches. So archiving the same
deliveries again adds nothing, and a rerun after a stop adds only what is
missing. Requests without ``created_at`` have a partition of their own.

Assumes one writer at a time, as a scheduled job gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from apilens.functions.columns import count_rows
from apilens.sinks import fs
from apilens.sources.schemas import REQUEST_LOGS

STORED = StructType([*REQUEST_LOGS.fields, StructField("day", DateType())])


class LogArchive:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self) -> DataFrame:
        """All columns of the log and ``day``; a filter on ``day`` reads only those days."""
        if not fs.exists(self.spark, self.root):
            return self.spark.createDataFrame([], STORED)
        return self.spark.read.schema(STORED).parquet(self.root)

    def add(self, logs: DataFrame) -> None:
        """Store the requests of ``logs`` that the archive lacks."""
        rows = logs.select(*REQUEST_LOGS.names).distinct().withColumn("day", F.to_date("created_at"))
        if fs.exists(self.spark, self.root):
            # One row per calendar day, to read only those days of the archive.
            days = [r[0] for r in logs.select(F.to_date("created_at")).distinct().collect()]
            touched = F.col("day").isNull() | F.col("day").isin([d for d in days if d])
            rows = rows.join(self.read().where(touched).select("log_id"), "log_id", "left_anti")
            # Kept apart from the files that the append adds to.
            rows = rows.checkpoint(eager=True)
        # Few files per day, and a day of very many requests is split over tasks.
        rows.hint("rebalance", "day").select(*STORED.names).write.mode("append").partitionBy("day").parquet(self.root)

    def archive(self, logs: DataFrame) -> DataFrame:
        """Store ``logs`` and report each of the archive's days: requests held,
        further copies of them among ``logs``, and requests that were received
        on a later date. The row with no day is for requests without ``created_at``."""
        self.add(logs)
        late = F.to_date("received_at") > F.col("day")
        held = self.read().groupBy("day").agg(count_rows().alias("requests"), F.count_if(late).alias("late"))
        delivered = logs.groupBy("log_id", F.to_date("created_at").alias("on")).agg((count_rows() - 1).alias("copies"))
        copies = delivered.groupBy("on").agg(F.sum("copies").alias("copies"))
        return held.join(copies, F.col("day").eqNullSafe(F.col("on")), "left").select(
            "day", "requests", F.coalesce("copies", F.lit(0)).alias("copies"), "late"
        )
