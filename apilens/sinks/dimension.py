"""The stored city dimension: an insert-only Parquet folder.

New rows are appended as new files; an existing city is never updated. Each
append first removes cities the store already holds, so re-running an
enrichment, or resuming one that stopped part way, never stores a city twice.
Spark commits an append only when every task has finished, so a failed write
adds nothing.

Assumes one writer at a time, as a scheduled job gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apilens.operators.geo import GEO_COLUMNS
from apilens.sinks import fs
from apilens.sources.schemas import GEO_DATA


# Rows per file written by one append.
ROWS_PER_FILE = 1_000_000


class GeoDimension:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        return fs.exists(self.spark, self.root)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], GEO_DATA)
        return self.spark.read.schema(GEO_DATA).parquet(self.root)

    def create(self, rows: DataFrame) -> None:
        """Start the store from an existing dimension; refuses an existing store."""
        rows.select(*GEO_COLUMNS).write.mode("errorifexists").parquet(self.root)

    def append_missing(self, rows: DataFrame) -> int:
        """Append the rows whose city the store lacks; returns how many.

        The rows are checkpointed before writing, which pins them (and any
        geocoder calls behind them) and cuts their lineage from the files
        being appended to.
        """
        fresh = rows.select(*GEO_COLUMNS).join(self.read().select("city"), "city", "left_anti")
        fresh = fresh.checkpoint(eager=True)
        n = fresh.count()
        self.append(fresh, n)
        return n

    def append(self, rows: DataFrame, n: int) -> None:
        """Append ``n`` rows whose cities the store is known to lack."""
        if n:
            # One file per million new rows keeps a run of small appends from
            # leaving many near-empty files behind.
            rows.select(*GEO_COLUMNS).coalesce(n // ROWS_PER_FILE + 1).write.mode("append").parquet(self.root)

    # Progress markers let a job that processes several slices resume after a
    # stop at the first slice not yet done.

    def _marker(self, name: str) -> str:
        return f"{self.root}/_progress/{name}"

    def is_done(self, name: str) -> bool:
        return fs.exists(self.spark, self._marker(name))

    def mark_done(self, name: str) -> None:
        fs.write_text(self.spark, self._marker(name), "")
