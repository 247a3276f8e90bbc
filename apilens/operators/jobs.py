"""Reports over runs of the menu import job.

Input is the conformed ``tasks`` frame. Every report starts from the completed
runs (both timestamps set). Durations are grouped by the day a run started,
everything else by the date it finished, so a run that crosses midnight lands
on different days in the two kinds of report.

The run table is small compared with the access log, but the reports are
still plain partial + final aggregates keyed by a date, so they scale with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.functions.columns import count_rows, date_of, day_bucket
from apilens.sources.schemas import ENTITIES


def completed_tasks(tasks: DataFrame) -> DataFrame:
    """Runs with both a start and an end time, every column unchanged.

    Runs that end before they start are kept.
    """
    return tasks.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull())


def daily_task_duration(tasks: DataFrame) -> DataFrame:
    """Mean run duration in seconds, per day on which the run started."""
    done = completed_tasks(tasks)
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))
    return done.groupBy(day_bucket("started_at").alias("day")).agg(
        (F.avg(micros) / F.lit(1e6)).alias("avg_seconds")
    )


def _by_finish_date(tasks: DataFrame, *aggs) -> DataFrame:
    return completed_tasks(tasks).groupBy(date_of("finished_at").alias("date")).agg(*aggs)


def _requests_sum():
    return F.sum(F.col("requests").cast("long")).alias("requests")


def _delta_sums():
    # Per-row difference, widened first; a row with either side NULL adds nothing.
    return [
        F.sum(F.col(f"end_{e}").cast("long") - F.col(f"start_{e}").cast("long")).alias(e)
        for e in ENTITIES
    ]


def daily_task_requests(tasks: DataFrame) -> DataFrame:
    """Upstream requests made by runs, per finish date; NULL if all are NULL."""
    return _by_finish_date(tasks, _requests_sum())


def daily_task_count(tasks: DataFrame) -> DataFrame:
    """Completed runs per finish date."""
    return _by_finish_date(tasks, count_rows().alias("tasks"))


def daily_task_deltas(tasks: DataFrame) -> DataFrame:
    """Net change of each entity counter per finish date; may be negative."""
    return _by_finish_date(tasks, *_delta_sums())


def daily_task_summary(tasks: DataFrame) -> DataFrame:
    """Run count, requests and the eight counter deltas per finish date.

    The three reports group the same rows by the same key, so one aggregate
    computes them all.
    """
    return _by_finish_date(tasks, count_rows().alias("tasks"), _requests_sum(), *_delta_sums())


SUMMARY_COLUMNS = ["date", "tasks", "requests", *ENTITIES]
