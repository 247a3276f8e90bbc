"""An exactly-once result table for streaming aggregates.

Each micro-batch's partial counts are added to the stored table (see
``apilens.plans.incremental.merge_additive``) and written as a new version
whose metadata records the batch id. When Spark replays a batch after a
restart, the sink sees that id already applied and skips it, so nothing is
counted twice; Spark's own checkpoint makes sure nothing is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from apilens.plans.incremental import merge_additive
from apilens.sinks.versioned import VersionedTable


class AdditiveTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        columns: list[str],
        empty: Callable[[SparkSession], DataFrame],
        owner: str = "",
    ):
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.key = key
        self.columns = columns
        self.empty = empty
        self.owner = owner

    def has_applied(self, batch_id: int) -> bool:
        """Whether the table holds the counts of this batch.

        Batch ids belong to the checkpoint that ``owner`` names, so a table
        filled under another one is refused.
        """
        found = self.table.metadata()
        if found.get("owner", self.owner) != self.owner:
            raise ValueError(f"the table was filled under checkpoint {found['owner']!r}, not {self.owner!r}")
        return batch_id <= int(found.get("batch", -1))

    def read(self) -> DataFrame:
        df = self.table.read()
        return df if df is not None else self.empty(self.spark)

    def apply(self, partial: DataFrame, batch_id: int) -> None:
        """Add one micro-batch's partial counts, once per batch id."""
        if self.has_applied(batch_id):
            return
        # The new version goes to its own folder, so reading the current one
        # while writing needs no materialization in between.
        merged = merge_additive(self.read(), partial, self.key, self.columns)
        self.table.write(merged, {"batch": batch_id, "owner": self.owner})
