"""Pairs of cities that are probably one place: close to each other, or spelled nearly alike.

Neither report compares every city with every other. Close places share or touch a
cell of a grid, and similar names share a piece of text, so both look pairs up by an
equal key first and then measure them exactly.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

EARTH_KM = 6371.0


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two places, structs with latitude and longitude in degrees."""
    lat_a, lat_b, lon_a, lon_b = (F.radians(f"{place}.{part}") for part in ("latitude", "longitude") for place in (a, b))
    bow = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), bow)))


def nearby_duplicate_cities(geo_data: DataFrame, max_km: float = 2.0) -> DataFrame:
    """Stored cities at most ``max_km`` from each other.

    One row per pair: city and other_city (in code-point order) and distance_km. Rows
    without a place on earth, or at 0, 0, the stand-in for missing coordinates, are left out.

    Places are put in a grid of cubes in space, not of degrees, so poles and the 180th
    meridian are like any other place. The cubes are as wide as the limit, so a
    place is compared with its own cube and the 26 around it.
    """
    at = F.struct("latitude", "longitude")
    real = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    width = F.lit(max(max_km, 0.001) * (1 + 1e-9) / EARTH_KM)
    axes = [F.floor(x / width) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    placed = geo_data.where(real).select("city", at.alias("at"), *[x.alias(n) for x, n in zip(axes, "xyz")])
    around = placed.select(F.col("city").alias("other_city"), F.col("at").alias("other_at"), *[F.col(n) for n in "xyz"])
    for n in "xyz":
        around = around.withColumn(n, F.explode(F.array(*[F.col(n) + step for step in (-1, 0, 1)])))
    pairs = placed.join(around, ["x", "y", "z"]).where("city < other_city")
    return pairs.select("city", "other_city", distance_km("at", "other_at").alias("distance_km")).where(F.col("distance_km") <= max_km)


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form (NFC)."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def misspelled_cities(missing: DataFrame, geo_data: DataFrame, max_edits: int = 2) -> DataFrame:
    """Cities of ``missing`` (city) that are at most ``max_edits`` letters off a stored one.

    One row per pair: city, stored_city and edits, the fewest characters to insert,
    delete or replace, without regard to case, outer spaces and Unicode form.

    A stored name is cut into one part more than edits are allowed, so at least one
    part stays whole in any such misspelling, at most ``max_edits`` places away.
    Names are joined on such a part, its number and the length of the stored name.
    """
    parts = max_edits + 1
    form = lambda city: F.lower(F.trim(composed(city)))
    # Part k (from 0) of a name of n characters: where it begins, from 0, and how long it is.
    begins = lambda n, k: F.floor(n * k / parts).cast("int")
    many = lambda n, k: (F.floor(n * (k + 1) / parts) - F.floor(n * k / parts)).cast("int")
    every = F.sequence(F.lit(0), F.lit(max_edits))

    stored = geo_data.select(F.col("city").alias("stored_city"), form("city").alias("stored_form")).withColumn("length", F.length("stored_form"))
    stored = stored.withColumn("k", F.explode(every))
    stored = stored.withColumn("part", F.substr("stored_form", begins(F.col("length"), F.col("k")) + 1, many(F.col("length"), F.col("k"))))

    unknown = missing.select("city", form("city").alias("form"))
    lengths = F.sequence(F.greatest(F.lit(0), F.length("form") - max_edits), F.length("form") + max_edits)
    unknown = unknown.withColumn("length", F.explode(lengths)).withColumn("k", F.explode(every))
    start = begins(F.col("length"), F.col("k"))
    unknown = unknown.withColumn("start", F.explode(F.sequence(F.greatest(F.lit(0), start - max_edits), start + max_edits)))
    size = many(F.col("length"), F.col("k"))
    unknown = unknown.where(F.col("start") + size <= F.length("form")).select("city", "form", "length", "k", F.substr("form", F.col("start") + 1, size).alias("part")).distinct()

    pairs = unknown.join(stored, ["length", "k", "part"]).select("city", "form", "stored_city", "stored_form").distinct()
    edits = F.levenshtein("form", "stored_form", max_edits)
    return pairs.select("city", "stored_city", edits.alias("edits")).where("edits >= 0")
