"""Restaurants with the same clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apilens.functions.columns import count_rows

# Path of a restaurant or of anything below it.
RESTAURANT_PATH = r"^/v[12]/restaurants/([0-9]+)(?:/|\z)"


def related_restaurants(logs: DataFrame, most: int = 10, deduplicated: bool = False) -> DataFrame:
    """For each restaurant, the ``most`` others whose clients overlap most with its own.

    A client knows a restaurant if it ever requested a path of it. ``similarity`` is the
    share of clients that know both among those that know either; restaurants without
    a common client are left out. Equal similarity: larger ``shared`` first, then by name.

    Clients that know the same restaurants are added up before pairs are made, so the
    many with one or two restaurants cost little. Pairs grow with the restaurants a
    client knows, not with its requests. Copies of requests change nothing.
    """
    known = logs.where(F.col("hashed_ip").isNotNull() & F.col("path").rlike(RESTAURANT_PATH))
    known = known.select("hashed_ip", F.regexp_extract("path", RESTAURANT_PATH, 1).alias("restaurant"))
    tastes = known.groupBy("hashed_ip").agg(F.sort_array(F.collect_set("restaurant")).alias("known"))
    tastes = tastes.groupBy("known").agg(count_rows().alias("clients")).checkpoint()

    one = tastes.select("known", "clients", F.explode("known").alias("restaurant"))
    sizes = one.groupBy("restaurant").agg(F.sum("clients").alias("clients"))
    later = F.filter("known", lambda other: other > F.col("restaurant"))
    pairs = one.select("clients", "restaurant", F.explode(later).alias("related"))
    pairs = pairs.groupBy("restaurant", "related").agg(F.sum("clients").alias("shared"))
    both = pairs.unionByName(pairs.select(F.col("related").alias("restaurant"), F.col("restaurant").alias("related"), "shared"))

    others = sizes.select(F.col("restaurant").alias("related"), F.col("clients").alias("others"))
    either = F.col("clients") + F.col("others") - F.col("shared")
    rated = both.join(sizes, "restaurant").join(others, "related").withColumn("similarity", F.col("shared") / either)
    best = Window.partitionBy("restaurant").orderBy(F.desc("similarity"), F.desc("shared"), "related")
    return rated.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most).select(
        "restaurant", "position", "related", "shared", "similarity"
    )
