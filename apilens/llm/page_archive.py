"""Web pages stored as WARC records, each repeated payload once, and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.llm.scratch import Scratch
from apilens.llm.warc import register


def page_records(pages: DataFrame, scratch: Scratch, least_bytes: int = 1000) -> DataFrame:
    """A WARC record for each row of ``pages`` (page_id, url, html), null html counting as empty.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest
    page_id holds the payload and the others refer to it. Rows that repeat that page_id
    hold it too.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.cast("binary").alias("payload"), F.sha1(html).alias("payload_digest"), F.octet_length(html).cast("long").alias("content_length"))
    repeated = rows.where(F.col("content_length") >= least_bytes).groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    # Written, so that the join knows how small it is and can split a frequent payload.
    holders = scratch.save(repeated.drop("n"), "holders")
    held = rows.join(holders, "payload_digest", "left")
    revisit = F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    urn = lambda page_id: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")))
    return held.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), urn(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), "payload_digest",
        F.when(revisit, urn(F.col("holder"))).alias("refers_to"), "content_length", F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to WARC archives and report what they hold.

    One row per page: page_id, payload_bytes, payload_digest (SHA-1), record_type
    ('response' or 'revisit') and refers_to (the page that holds the payload of a revisit).
    Size and digest of a response are taken from the payload read back.
    """
    spark = pages.sparkSession
    register(spark)
    scratch = Scratch(spark)
    page_records(pages, scratch).write.format("warc").mode("append").save(scratch.path("archive"))
    records = spark.read.format("warc").load(scratch.path("archive"))
    page = lambda urn: F.expr(f"try_cast(replace({urn}, 'urn:page:', '') as long)")
    return records.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), F.col("content_length")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )
