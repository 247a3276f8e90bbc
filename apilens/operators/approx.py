"""Estimated counterparts of the distinct-count and top-k reports.

Distinct counts use Spark's HyperLogLog++ sketch (``approx_count_distinct``):
each task keeps a fixed-size register array per group and the arrays merge,
so memory does not grow with the number of distinct clients. With a target
relative standard deviation of 1%, a 5% relative error is a five-sigma event,
and small counts (below a few thousand) are estimated by linear counting,
which is exact in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.functions.columns import count_rows, hour_bucket, param_names
from apilens.operators.traffic import metered, single_row_id

# Target relative standard deviation of the distinct-count sketches.
RSD = 0.01


def approx_unique_ips(logs: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct non-NULL clients over every row."""
    return logs.agg(F.approx_count_distinct("hashed_ip", rsd).alias("total")).select(single_row_id(), "total")


def approx_distinct_keys(logs: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct non-NULL API keys among metered rows."""
    return metered(logs).agg(F.approx_count_distinct("api_key", rsd).alias("total")).select(
        single_row_id(), "total"
    )


def approx_hourly_unique_visitors(logs: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct clients per clock hour."""
    return logs.groupBy(hour_bucket("created_at").alias("hour")).agg(
        F.approx_count_distinct("hashed_ip", rsd).alias("visitors")
    )


def approx_hour_of_day_unique_ips(logs: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct clients of metered rows per hour of day (at most 24
    rows, hours ascending, NULL last)."""
    return (
        metered(logs)
        .groupBy(F.hour("created_at").alias("hour_of_day"))
        .agg(F.approx_count_distinct("hashed_ip", rsd).alias("total"))
        .orderBy(F.asc_nulls_last("hour_of_day"))
        .limit(24)
    )


def approx_top_params(logs: DataFrame, k: int = 10, tracked: int = 50_000) -> DataFrame:
    """The ``k`` most used parameter names, from a sketch that tracks up to
    ``tracked`` names.

    Counts are exact while there are fewer than three quarters as many names,
    and off by a small share of all counts beyond that. Ties are broken by name.
    """
    # Names are short, so a task that looks for copies holds little, however long the params are.
    pairs = logs.select("log_id", F.explode(param_names("params")).alias("param")).distinct()
    # More than k are taken from the sketch, so that ties at the end are settled by name.
    top = pairs.agg(F.expr(f"approx_top_k(param, 1000, {tracked})").alias("top"))
    return (
        top.select(F.explode("top").alias("one")).select(F.col("one.item").alias("param"), F.col("one.count").alias("total"))
        .orderBy(F.desc("total"), F.asc("param"))
        .limit(k)
    )
