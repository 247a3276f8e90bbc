"""Reading sessions from a relational database over JDBC.

The site and city filters are expressed as DataFrame filters, which Spark's
JDBC source pushes into the query's WHERE clause, so only the chosen rows
leave the database. A numeric or date column with bounds splits the read into
parallel range queries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apilens.sources.schemas import SESSIONS
from apilens.sources.tables import conform


def read_site_sessions(
    spark: SparkSession,
    url: str,
    table: str,
    website_ids: Iterable[str],
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Sessions of ``website_ids`` that have a city ('' kept, repeated rows
    kept), with the columns the geo enrichment needs."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")  # the tables hold naive times
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.load()
    chosen = df.where(F.col("website_id").isin(list(website_ids)) & F.col("city").isNotNull())
    return conform(chosen, SESSIONS, table)
