"""Data checks on report inputs and outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str | Column, name: str | None = None) -> DataFrame:
    """Non-NULL values of ``key`` that occur in two or more rows, with
    ``copies`` = their number of rows.

    A partial count per map task collapses a hot value before the shuffle.
    """
    k = F.col(key) if isinstance(key, str) else key
    name = name or (key if isinstance(key, str) else "key")
    return (
        df.where(k.isNotNull())
        .groupBy(k.alias(name))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_log_ids(logs: DataFrame) -> DataFrame:
    """Delivery ids of the access log that occur more than once."""
    return duplicate_keys(logs, "log_id")
