"""Geo enrichment jobs over the tables of one folder, and their store forms.

The ``(spark, root)`` functions compute a step's result from the input tables
without writing anything. ``enrich_geo_into`` and ``enrich_geo_by_day`` write
to a stored dimension (see ``apilens.sinks.dimension``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.operators import city_pairs, geo
from apilens.sinks.dimension import GeoDimension
from apilens.sources.tables import Tables


def site_sessions(spark, root):
    t = Tables(spark, root)
    return geo.site_sessions(t.sessions_full(), t.websites())


def candidate_cities(spark, root):
    t = Tables(spark, root)
    return geo.candidate_cities(t.sessions(), t.websites())


def missing_cities(spark, root):
    t = Tables(spark, root)
    return geo.missing_cities(geo.candidate_cities(t.sessions(), t.websites()), t.geo_data())


def geocode_cities(spark, root):
    t = Tables(spark, root)
    return geo.geocode_from_replies(missing_cities(spark, root), t.geocode_replies())


def parse_geocodes(spark, root):
    return geo.parse_geocodes(geocode_cities(spark, root))


def insert_missing_geo(spark, root):
    return geo.insert_missing_geo(parse_geocodes(spark, root), Tables(spark, root).geo_data())


def enrichment_counts(spark, root):
    t = Tables(spark, root)
    return geo.enrichment_counts(
        t.geo_data(),
        geo.site_sessions(t.sessions(), t.websites()),
        geo.candidate_cities(t.sessions(), t.websites()),
    )


def geocode_outcomes(spark, root):
    return geo.geocode_outcomes(parse_geocodes(spark, root))


def enrich_geo(spark, root):
    t = Tables(spark, root)
    return geo.enrich_geo(t.sessions(), t.websites(), t.geo_data(), replies=t.geocode_replies())


def enrich_geo_into(
    store: GeoDimension,
    sessions: DataFrame,
    websites: DataFrame,
    replies: DataFrame | None = None,
    resolver: Callable[[str], str | None] | None = None,
) -> int:
    """One enrichment run against a stored dimension: append the newly
    geocoded cities; returns how many were added. A rerun adds nothing."""
    new = geo.new_geo_rows(sessions, websites, store.read(), replies=replies, resolver=resolver)
    return store.append_missing(new)


def enrich_geo_by_day(
    store: GeoDimension,
    sessions: DataFrame,
    websites: DataFrame,
    replies: DataFrame | None = None,
    resolver: Callable[[str], str | None] | None = None,
) -> list[tuple[str, int]]:
    """Run the enrichment once per session day, in ascending date order, each
    day seeing the dimension the previous days left. One append per day.

    Replies do not depend on the day, so the run looks every missing city up
    once, on its first day, instead of re-reading all sessions per day: one
    distributed pass finds each candidate city's first day (a partial
    aggregate per map task, so a hot city costs one row per task), the lookups
    and parsing happen once, and day ``d`` appends the cities first seen on
    ``d``. A city whose lookup fails is never inserted, as it would fail again
    on any later day.

    A day is marked done after its append commits, so a rerun after a stop
    resumes at the first unmarked day; re-running a day whose append
    committed but whose mark did not adds nothing. Cities of sessions that
    arrive late for a finished day are added by the next run. Sessions with no
    ``created_at`` belong to no day. Only the per-day row counts (one row per
    calendar day) reach the driver.
    """
    day = F.to_date("created_at")
    chosen = geo.chosen_sessions(sessions, websites).where(F.col("created_at").isNotNull())
    days = [
        r.d for r in chosen.select(day.alias("d")).distinct().orderBy("d").collect()
    ]
    first_seen = (
        chosen.where(
            F.col("city").isNotNull() & (F.col("city") != "") & (F.col("country") == geo.COUNTRY)
        )
        .groupBy("city")
        .agg(F.min(day).alias("first_day"))
    )
    current = store.read()
    missing = first_seen.join(current.select("city"), "city", "left_anti")
    cities = missing.select("city")
    looked_up = (
        geo.geocode_from_replies(cities, replies)
        if replies is not None
        else geo.geocode_with(cities, resolver)
    )
    rows = geo.insert_missing_geo(geo.parse_geocodes(looked_up), current).join(
        missing, "city"
    )
    rows = rows.checkpoint(eager=True)
    per_day = dict(rows.groupBy("first_day").count().collect())
    done = []
    for d in days:
        name = d.isoformat()
        if store.is_done(name):
            continue
        # The first day of this run also takes earlier days' rows the store
        # lacks, so nothing is lost whatever state a stop left behind.
        earlier = not done
        pending = sum(n for k, n in per_day.items() if k == d or (earlier and k < d))
        # ``rows`` has only cities that the store lacks, each on one day.
        store.append(rows.where(F.col("first_day") <= F.lit(d) if earlier else F.col("first_day") == F.lit(d)), pending)
        store.mark_done(name)
        done.append((name, pending))
    if not done and per_day:
        # Sessions that came late for finished days, and no newer day to take them along.
        late = sum(per_day.values())
        store.append(rows, late)
        done.append((max(per_day).isoformat(), late))
    return done


def city_spelling_variants(spark, root):
    t = Tables(spark, root)
    return geo.city_spelling_variants(t.sessions(), t.websites(), t.geo_data())


def stale_geo_rows(spark, root):
    t = Tables(spark, root)
    return geo.stale_geo_rows(t.sessions(), t.websites(), t.geo_data())


def visitor_map(spark, root):
    t = Tables(spark, root)
    return geo.visitor_map(t.sessions(), t.websites(), t.geo_data())


def nearby_duplicate_cities(spark, root):
    return city_pairs.nearby_duplicate_cities(Tables(spark, root).geo_data())


def misspelled_cities(spark, root):
    return city_pairs.misspelled_cities(missing_cities(spark, root), Tables(spark, root).geo_data())


def repair_geo_into(
    store: GeoDimension,
    repaired: GeoDimension,
    replies: DataFrame | None = None,
    resolver: Callable[[str], str | None] | None = None,
) -> DataFrame:
    """Look the leftovers of ``store`` up again and write the whole dimension to
    the new store ``repaired``, which is returned reread.

    ``store`` itself is never changed, so it stays readable whatever happens;
    later jobs take ``repaired`` once this has returned. After a failed write,
    repeat with another new folder.
    """
    repaired.create(geo.repair_geo_data(store.read(), replies, resolver))
    return repaired.read()
