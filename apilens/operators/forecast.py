"""Forecast of the API's requests per clock hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apilens.functions.columns import count_rows, ntz_literal
from apilens.operators.traffic import unique_requests

HOUR = dt.timedelta(hours=1)


def traffic_forecast(
    logs: DataFrame, cutoff: dt.datetime, days: int = 14, weeks: int = 4, deduplicated: bool = False
) -> DataFrame:
    """Expected requests in each clock hour from ``cutoff`` on, for ``days`` days.

    Only rows received before ``cutoff`` count. A day's requests are expected to be the
    mean of that weekday over the last ``weeks`` weeks, spread over its hours as in
    all of these days together. That evens out chance and incidents in single hours,
    and the weeks are few, so that holidays drop out soon. A history that begins
    later counts from its first day; without one, 0 is expected.
    """
    start = cutoff.replace(minute=0, second=0, microsecond=0)
    start += HOUR if start < cutoff else dt.timedelta(0)
    begin = start - dt.timedelta(weeks=weeks)
    recent = logs.where(
        (F.col("received_at") < ntz_literal(cutoff)) & (F.col("created_at") >= ntz_literal(begin)) & (F.col("created_at") < ntz_literal(start))
    )
    # Days and hours are counted from the time of the forecast, so weekdays repeat every 7 days.
    hour = F.timestamp_diff("HOUR", ntz_literal(begin), F.col("created_at")).alias("hour")
    hours = unique_requests(recent, hour, deduplicated=deduplicated).groupBy("hour").agg(count_rows().alias("requests"))
    day, hour_of_day = F.expr("hour div 24"), F.col("hour") % 24

    calendar = logs.sparkSession.range(7 * weeks).withColumnRenamed("id", "day")
    totals = hours.groupBy(day.alias("day")).agg(F.sum("requests").alias("requests"))
    first = F.min(F.when(F.col("requests").isNotNull(), F.col("day"))).over(Window.partitionBy())
    past = calendar.join(totals, "day", "left").withColumn("first", first).where("day >= first")
    past = past.select("day", F.coalesce("requests", F.lit(0)).alias("requests"))
    by_weekday = past.groupBy((F.col("day") % 7).alias("weekday")).agg(F.avg("requests").alias("usual"))
    shares = hours.groupBy(hour_of_day.alias("hour_of_day")).agg(F.sum("requests").alias("requests"))
    shares = shares.select("hour_of_day", (F.col("requests") / F.sum("requests").over(Window.partitionBy())).alias("share"))

    ahead = logs.sparkSession.range(24 * days).withColumnRenamed("id", "hour")
    ahead = ahead.select("hour", (day % 7).alias("weekday"), hour_of_day.alias("hour_of_day"))
    # A history of under a week lacks some weekdays; these get the mean of all days.
    mean_day = past.agg(F.avg("requests").alias("mean"))
    weekdays = logs.sparkSession.range(7).withColumnRenamed("id", "weekday").join(by_weekday, "weekday", "left")
    weekdays = weekdays.select("weekday", F.coalesce("usual", mean_day.scalar()).alias("usual"))
    expected = F.coalesce(F.col("usual") * F.col("share"), F.lit(0.0))
    return ahead.join(weekdays, "weekday", "left").join(shares, "hour_of_day", "left").select(
        F.timestamp_add("HOUR", F.col("hour"), ntz_literal(start)).alias("hour"), expected.alias("expected")
    )
