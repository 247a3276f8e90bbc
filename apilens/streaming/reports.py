"""Streaming reports over the access log and the run table.

The log is read as a stream of Parquet files, in whatever order they arrive.
A redelivered row is an exact copy of its original, so each micro-batch leaves
out what ``SeenRows`` holds from earlier ones. Late rows, whose ``created_at`` is
far behind, are counted in the bucket of their own ``created_at``.

Each micro-batch is aggregated with the batch reports of
``apilens.operators`` and merged into an ``AdditiveTable``. Reports that are
ratios keep their numerator and denominator and compute the ratio on read.
Exact distinct visitors are counted in the same way: a (hour, client) pair
counts in the batch that first brings it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apilens.functions.columns import ERROR_STATUS, count_rows, date_of, hour_bucket, is_metered
from apilens.operators import jobs, traffic
from apilens.sources.schemas import REQUEST_LOGS, TASKS
from apilens.streaming.seen import SeenRows
from apilens.streaming.sink import AdditiveTable

# What the log reports count by, and the arrival time that tells where to look for copies.
COUNTED_COLUMNS = ("log_id", "received_at", "created_at", "status", "ratelimit_limit", "method")


def log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The access log as a stream of Parquet files under ``path``."""
    reader = spark.readStream.schema(REQUEST_LOGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def task_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Run records as a stream of Parquet files under ``path``."""
    reader = spark.readStream.schema(TASKS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def deliveries(batch: DataFrame) -> DataFrame:
    """The few short columns that reports count by."""
    return batch.select(*COUNTED_COLUMNS)


def visits(batch: DataFrame) -> DataFrame:
    """The (hour, client) pairs of a batch."""
    return batch.select(hour_bucket("created_at").alias("hour"), "hashed_ip")


@dataclass(frozen=True)
class StreamingReport:
    """How a report is kept current from a stream.

    ``rows`` picks from a micro-batch what the report counts. Of rows that agree
    in ``identity`` only the first counts; they share the time ``arrived``.
    Without an ``identity`` every row counts. ``partial`` aggregates the rows of
    one batch; ``view`` turns the stored counts into the report's columns.
    """

    key: str
    columns: list[str]
    schema: str
    partial: Callable[[DataFrame], DataFrame]
    view: Callable[[DataFrame], DataFrame] = lambda df: df
    rows: Callable[[DataFrame], DataFrame] = deliveries
    identity: tuple[str, ...] = ("log_id",)
    arrived: str = "received_at"


def _error_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(hour_bucket("created_at").alias("hour")).agg(
        count_rows().alias("requests"),
        F.count_if(F.col("status") >= ERROR_STATUS).alias("errors"),
    )


_STATUS_SCHEMA = "id int, " + ", ".join(f"{c} bigint" for c in traffic.STATUS_COLUMNS)
_DAY_STATUS_SCHEMA = "day timestamp_ntz, " + ", ".join(f"{c} bigint" for c in traffic.STATUS_COLUMNS)

TOTAL_REQUESTS = StreamingReport(
    "id", ["total"], "id int, total bigint",
    lambda df: df.agg(count_rows().alias("total")).select(F.lit(1).cast("int").alias("id"), "total"),
)
HOURLY_REQUESTS = StreamingReport(
    "hour", ["requests"], "hour timestamp_ntz, requests bigint",
    lambda df: df.groupBy(hour_bucket("created_at").alias("hour")).agg(count_rows().alias("requests")),
)
HOURLY_ERROR_RATE = StreamingReport(
    "hour", ["requests", "errors"], "hour timestamp_ntz, requests bigint, errors bigint",
    _error_counts,
    lambda df: df.select("hour", (F.lit(100.0) * F.col("errors") / F.col("requests")).alias("error_pct")),
)
HOURLY_UNIQUE_VISITORS = StreamingReport(
    "hour", ["visitors"], "hour timestamp_ntz, visitors bigint",
    lambda df: df.groupBy("hour").agg(F.count("hashed_ip").alias("visitors")),
    rows=visits, identity=("hour", "hashed_ip"), arrived="hour",
)
STATUS_BREAKDOWN = StreamingReport(
    "id", list(traffic.STATUS_COLUMNS), _STATUS_SCHEMA, traffic.status_breakdown,
)
DAILY_STATUS_BREAKDOWN = StreamingReport(
    "day", list(traffic.STATUS_COLUMNS), _DAY_STATUS_SCHEMA,
    traffic.daily_status_breakdown,
)
REQUESTS_BY_METHOD = StreamingReport(
    "method", ["total"], "method string, total bigint",
    lambda df: df.where(is_metered()).groupBy("method").agg(count_rows().alias("total")),
)
DAILY_TASK_COUNT = StreamingReport(
    "date", ["tasks"], "date date, tasks bigint",
    lambda df: jobs.completed_tasks(df).groupBy(date_of("finished_at").alias("date")).agg(
        count_rows().alias("tasks")
    ),
    rows=lambda df: df, identity=(),
)


def start_report(
    stream: DataFrame,
    report: StreamingReport,
    table_root: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> tuple[StreamingQuery, AdditiveTable]:
    """Start keeping ``report`` current in a table at ``table_root``.

    ``checkpoint`` is the stream's progress folder; restarting with the same
    folder resumes where the last run stopped.
    """
    spark = stream.sparkSession
    table = AdditiveTable(
        spark, table_root, report.key, report.columns,
        lambda s: s.createDataFrame([], report.schema), owner=checkpoint,
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        rows = report.rows(batch)
        if report.identity:
            seen = SeenRows(batch.sparkSession, f"{table_root.rstrip('/')}/seen", list(report.identity))
            rows = seen.add(rows, report.arrived, batch_id)
        table.apply(report.partial(rows), batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(), table


def run_until_caught_up(
    stream: DataFrame, report: StreamingReport, table_root: str, checkpoint: str
) -> DataFrame:
    """Process everything available now, then return the report as stored."""
    query, table = start_report(stream, report, table_root, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return report.view(table.read())
