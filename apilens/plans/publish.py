"""Publishing reports as versioned Parquet tables a dashboard reads.

``publish_reports`` recomputes the named reports in full and writes each as a
new version under ``<root>/<report>``. The previous version stays readable
until the new one is complete, a failed write leaves it current, and a report
whose key repeats a non-NULL value is refused.

Scale notes: about thirty reports read the access log. The count, sum and
mean reports roll up from one hourly traffic cube (one pass over the log,
one de-duplication shuffle of its narrow projection), which is checkpointed
to the cluster's checkpoint folder and is small: its rows grow with hours x
status codes x methods, not with requests. The five distinct-count and
parameter reports read only the log columns they need. Reports are
independent Spark jobs and are submitted from a few threads at once so the
cluster stays busy while small jobs start and finish.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apilens.operators.checks import duplicate_keys
from apilens.plans.catalog import REPORTS, Inputs
from apilens.sinks.versioned import VersionedTable


class UnknownReport(KeyError):
    """A requested report is not in the catalog; nothing was published."""


class DuplicateKey(ValueError):
    """A report's key repeats a non-NULL value; its new version stays unpublished."""


def shared_cube(inputs: Inputs) -> DataFrame:
    """The hourly traffic cube, materialized once in the checkpoint folder
    (which survives the loss of executors) and shared by the reports."""
    return inputs.traffic_cube().checkpoint(eager=True)


def publish_one(spark: SparkSession, inputs: Inputs, name: str, root: str) -> tuple[str, int]:
    """Build, check and publish one report; returns (name, rows stored).

    The report is computed once, straight into a staged version. The key
    check and the row count then read the stored files, and the version
    becomes current only if the key never repeats.
    """
    report = REPORTS[name]
    table = VersionedTable(spark, f"{root.rstrip('/')}/{name}")
    version = table.stage(report.build(inputs))
    stored = table.read_staged(version)
    # One pass over the stored rows gives both the row count and the largest
    # number of rows sharing a non-NULL key.
    per_key = stored.groupBy(F.col(report.key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.max(F.when(F.col("k").isNotNull(), F.col("n"))).alias("copies"),
    ).first()
    if stats.copies is not None and stats.copies > 1:
        dupes = duplicate_keys(stored, report.key).limit(1).collect()
        raise DuplicateKey(f"{name}: key {report.key} repeats {dupes[0][0]!r}")
    table.commit(version)
    return name, int(stats.rows)


def publish_reports(
    spark: SparkSession,
    inputs: Inputs,
    names: list[str],
    root: str,
    parallelism: int = 8,
) -> DataFrame:
    """Publish ``names`` under ``root``; returns (report, rows) for each.

    Unknown names are rejected before anything is written.
    """
    unknown = [n for n in names if n not in REPORTS]
    if unknown:
        raise UnknownReport(f"unknown reports: {unknown}")
    if not names:
        return spark.createDataFrame([], "report string, rows bigint")
    names = list(dict.fromkeys(names))  # a report named twice is published once
    needs_cube = any(REPORTS[n].from_cube for n in names)
    shared = Inputs(
        logs=inputs.logs,
        tasks=inputs.tasks,
        buckets=inputs.buckets,
        logs_unique=inputs.logs_unique,
        cube=shared_cube(inputs) if needs_cube else None,
    )
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(lambda n: publish_one(spark, shared, n, root), names))
    return spark.createDataFrame(results, "report string, rows bigint")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current version of a published report, or None if never published."""
    return VersionedTable(spark, f"{root.rstrip('/')}/{name}").read()
