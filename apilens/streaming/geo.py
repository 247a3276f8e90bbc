"""Growing the city dimension continuously as sessions arrive.

Each micro-batch of sessions runs the enrichment against the dimension as it
stands and appends the new cities. The store's append skips cities it holds
already, so a batch replayed after a restart, or a repeated session delivery,
inserts nothing twice. A city whose lookup failed is looked up again when a
later batch brings it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apilens.plans.geo_jobs import enrich_geo_into
from apilens.sinks.dimension import GeoDimension
from apilens.sources.schemas import SESSIONS


def session_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SESSIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_enrich_geo(
    sessions: DataFrame,
    websites: DataFrame,
    store: GeoDimension,
    checkpoint: str,
    replies: DataFrame | None = None,
    resolver: Callable[[str], str | None] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        enrich_geo_into(store, batch, websites, replies=replies, resolver=resolver)

    writer = sessions.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
