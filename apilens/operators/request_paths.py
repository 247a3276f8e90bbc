"""Sequences of endpoints that many visits have in common.

Sequences grow by one endpoint at a time. A sequence can only be common if the two
parts that lack its last and its first endpoint are, so each pass joins the places of
common sequences with those one step further on, and counts visits per pair. Steps
are rows with a place in their visit, never lists, so a visit may go on for months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apilens.operators.traffic import unique_requests
from apilens.operators.usage import endpoint_of
from apilens.operators.visits import IDLE, numbered_visits, stretch_of


def visit_steps(logs: DataFrame, idle: dt.timedelta = IDLE, deduplicated: bool = False) -> DataFrame:
    """The endpoints of each visit in order: visit (its smallest log_id), place (from 1) and endpoint.

    Requests without a path only keep a visit going. An endpoint requested several
    times in a row is one step. Requests are put in order within stretches as long
    as the allowed pause, and the stretches are then joined by their first and last steps.
    """
    known = logs.where(F.col("hashed_ip").isNotNull() & F.col("created_at").isNotNull())
    stretch = stretch_of("created_at", idle).alias("stretch")
    # Copies of a request change neither times nor the smallest id.
    sums = known.groupBy("hashed_ip", stretch).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.min("log_id").alias("request")
    )
    whole = Window.partitionBy("hashed_ip", "visit")
    visits = numbered_visits(sums, idle).select("hashed_ip", "stretch", F.min("request").over(whole).alias("visit"))

    req = unique_requests(
        known.where(F.col("path").isNotNull()), "hashed_ip", "created_at", endpoint_of("path").alias("endpoint"), stretch,
        deduplicated=deduplicated,
    )
    in_turn = Window.partitionBy("visit", "stretch").orderBy("created_at", "log_id")
    moves = req.join(visits, ["hashed_ip", "stretch"]).withColumn("before", F.lag("endpoint").over(in_turn))
    moves = moves.where(F.col("before").isNull() | (F.col("before") != F.col("endpoint")))
    moves = moves.select("visit", "stretch", "endpoint", F.row_number().over(in_turn).alias("nth")).checkpoint()

    ends = moves.groupBy("visit", "stretch").agg(
        F.max("nth").alias("steps"), F.min_by("endpoint", "nth").alias("opening"), F.max_by("endpoint", "nth").alias("closing")
    )
    by_stretch = Window.partitionBy("visit").orderBy("stretch")
    again = F.coalesce(F.lag("closing").over(by_stretch) == F.col("opening"), F.lit(False)).cast("int")
    ends = ends.withColumn("again", again)
    earlier = F.sum(F.col("steps") - F.col("again")).over(by_stretch.rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select("visit", "stretch", "again", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return moves.join(ends, ["visit", "stretch"]).where("nth > again").select(
        "visit", F.expr("earlier + nth - again").alias("place"), "endpoint"
    )


def common_request_paths(
    logs: DataFrame, min_share: float = 1, idle: dt.timedelta = IDLE, deduplicated: bool = False
) -> DataFrame:
    """Sequences of two or more endpoints that directly follow each other in at least
    ``min_share`` percent of the visits with two or more steps.

    One row per sequence: endpoints, and visits that hold it at least once. There is one pass per length of sequence.
    """
    steps = visit_steps(logs, idle, deduplicated).checkpoint()
    moving = steps.where("place = 2").count()
    visits = F.count_distinct("visit").alias("visits")
    is_common = 100 * F.col("visits") >= min_share * moving

    def named(common: DataFrame) -> DataFrame:
        return common.withColumn("name", F.monotonically_increasing_id()).checkpoint()

    common = named(steps.groupBy("endpoint").agg(visits).where(is_common).withColumn("endpoints", F.array("endpoint")))
    places = steps.join(common, "endpoint").select("visit", "place", "name")
    found = common.select("endpoints", "visits").where("false")
    while not common.isEmpty():
        following = places.select("visit", (F.col("place") - 1).alias("place"), F.col("name").alias("next"))
        pairs = places.join(following, ["visit", "place"]).checkpoint()
        tails = common.select(F.col("name").alias("next"), F.element_at("endpoints", -1).alias("tail"))
        longer = pairs.groupBy("name", "next").agg(visits).where(is_common)
        longer = longer.join(common.select("name", "endpoints"), "name").join(tails, "next")
        common = named(longer.select(
            F.col("name").alias("head"), "next", "visits", F.array_append("endpoints", F.col("tail")).alias("endpoints")
        ))
        found = found.unionByName(common.select("endpoints", "visits"))
        places = pairs.withColumnRenamed("name", "head").join(common, ["head", "next"]).select("visit", "place", "name")
    return found
