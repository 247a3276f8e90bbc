"""What the menu imports mean for requests: how old the data is that they get, and
whether a running import slows them.

Both reports look requests up in stretches of time. The stretches are cut at the
borders of minutes or hours, so that the lookup is a join on equal minutes or
hours with a comparison of times within them. Import runs are few next to requests,
so their side is usually small enough for Spark to broadcast; else both sides are
dealt by minute or hour, and Spark splits those with very many requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apilens.functions.columns import count_rows
from apilens.operators.jobs import completed_tasks
from apilens.operators.traffic import metered, unique_requests
from apilens.operators.visits import micros

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _number(time, length: int):
    """Which stretch of ``length`` microseconds, counted from 1970, a time in microseconds falls in."""
    return F.floor(time / F.lit(length))


def data_age_at_request(logs: DataFrame, tasks: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Age of the menu data when requests were served, per clock hour.

    The age is the time since the last import that had finished by then. ``requests``
    counts all requests of the hour; ``avg_age_s`` and ``max_age_s`` are over those
    after the first finished import, NULL if there are none.

    Requests are joined only with imports that finished in the same minute, and
    added up per minute and import. Minutes without one then take over the last import
    of an earlier minute, and minutes take over from earlier days in the same way.
    """
    done = completed_tasks(tasks).select(micros("finished_at").alias("finished")).distinct()
    done = done.withColumn("minute", _number(F.col("finished"), MINUTE))
    following = F.lead("finished").over(Window.partitionBy("minute").orderBy("finished"))
    stretches = done.withColumn("until", F.coalesce(following, (F.col("minute") + 1) * MINUTE))

    req = unique_requests(logs.where(F.col("created_at").isNotNull()), micros("created_at").alias("at"), deduplicated=deduplicated)
    req = req.withColumn("minute", _number(F.col("at"), MINUTE))
    latest = stretches.withColumnRenamed("minute", "within")
    inside = (F.col("minute") == F.col("within")) & (F.col("at") >= F.col("finished")) & (F.col("at") < F.col("until"))
    sums = req.join(latest, inside, "left").groupBy("minute", "finished").agg(
        count_rows().alias("requests"), F.max("at").alias("last"), F.sum(F.col("at") - F.col("minute") * MINUTE).alias("offsets")
    )

    # Sums and imports by minute, with the last import before each minute of the day, then before each day.
    ends = done.groupBy("minute").agg(F.max("finished").alias("end"))
    days = ends.groupBy(_number(F.col("minute") * MINUTE, DAY).alias("day")).agg(F.max("end").alias("end"))
    placed = sums.unionByName(ends, allowMissingColumns=True).withColumn("day", _number(F.col("minute") * MINUTE, DAY))
    earlier = Window.partitionBy("day").orderBy("minute").rangeBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("today", F.max("end").over(earlier)).where(F.col("requests").isNotNull())
    calendar = placed.select("day").distinct().join(days, "day", "full")
    # One row per day of history.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    calendar = calendar.select("day", F.max("end").over(before).alias("yesterday"))
    aged = placed.join(calendar, "day").withColumn("served", F.coalesce("finished", "today", "yesterday"))
    known = F.when(F.col("served").isNotNull(), F.col("requests"))
    total = F.col("offsets") + F.col("requests").cast("double") * (F.col("minute") * MINUTE - F.col("served"))
    hour = F.timestamp_add("HOUR", _number(F.col("minute") * MINUTE, HOUR), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    return aged.groupBy(hour.alias("hour")).agg(
        F.sum("requests").alias("requests"), (F.sum(total) / F.sum(known) / 1e6).alias("avg_age_s"),
        (F.max(F.col("last") - F.col("served")) / 1e6).alias("max_age_s"),
    )


def running_stretches(tasks: DataFrame) -> DataFrame:
    """When at least one import runs: (number of an hour, from, until) in microseconds, none overlapping.

    A run lasts up to, but not including, its end; one that ends at or before its
    start never runs. Runs are cut at the hours they cross and merged within each.
    """
    runs = completed_tasks(tasks).select(micros("started_at").alias("start"), micros("finished_at").alias("end")).where("end > start")
    hours = F.sequence(_number(F.col("start"), HOUR), _number(F.col("end") - 1, HOUR))
    cut = runs.distinct().select("start", "end", F.explode(hours).alias("within")).select(
        "within", F.greatest("start", F.col("within") * HOUR).alias("start"), F.least("end", (F.col("within") + 1) * HOUR).alias("end")
    )
    in_turn = Window.partitionBy("within").orderBy("start", "end")
    reached = F.max("end").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    marked = cut.distinct().withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    merged = marked.withColumn("run", F.sum("opens").over(in_turn)).groupBy("within", "run")
    return merged.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def requests_during_imports(logs: DataFrame, tasks: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Metered requests and their mean latency (ms) while at least one import runs and while none does, per hour of the day."""
    req = metered(unique_requests(
        logs.where(F.col("created_at").isNotNull()), "ratelimit_limit", "process_time", micros("created_at").alias("at"), deduplicated=deduplicated
    ))
    req = req.withColumn("hour", _number(F.col("at"), HOUR))
    inside = (F.col("hour") == F.col("within")) & (F.col("at") >= F.col("start")) & (F.col("at") < F.col("end"))
    return req.join(running_stretches(tasks), inside, "left").groupBy(
        F.pmod("hour", F.lit(24)).cast("int").alias("hour_of_day"), F.col("within").isNotNull().alias("during_import")
    ).agg(count_rows().alias("requests"), F.avg("process_time").alias("avg_ms"))
