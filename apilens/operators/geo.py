"""Growing the city -> coordinates dimension from web-analytics sessions.

The enrichment finds French city names seen in sessions of the geo-enabled
websites, keeps those the dimension lacks, looks each one up once in a
geocoder, parses the first feature of each reply and appends the successful
rows. Cities compare as exact text everywhere: no trimming, case folding or
Unicode normalization.

Scale notes: the sessions are filtered at the scan, then reduced to distinct
city names with a partial aggregate per map task, so a hot city (a third of
all sessions) collapses to one row per task before the shuffle. The joins with
the website list and the dimension are left to Spark; adaptive execution turns
them into broadcast joins at run time when the measured side is small, and
keeps a sort-merge join otherwise. Lookups happen once per missing city, never
per session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from apilens.functions.columns import is_json

# Session country that selects cities for the dimension.
COUNTRY = "FR"

# Outcomes of one lookup.
OK, NO_MATCH, ERROR = "ok", "no_match", "error"

# The part of a geocoder reply that the parser reads. Properties stay raw JSON
# text so that an absent key can be told apart from a key holding null.
# Features stay text at first: only the first one is parsed further.
_REPLY_SCHEMA = "features array<string>"
_FEATURE_SCHEMA = "properties string, geometry struct<coordinates: array<double>>"

GEO_COLUMNS = ["city", "country_code", "region", "latitude", "longitude"]


def enabled_websites(websites: DataFrame) -> DataFrame:
    """Ids of the websites whose sessions feed the dimension (NULL is not chosen)."""
    return websites.where(F.col("geo_enabled")).select("website_id")


def site_sessions(sessions: DataFrame, websites: DataFrame | Iterable[str]) -> DataFrame:
    """Sessions of the chosen sites that report a city ('' included), one row
    per session id; a repeated delivery appears once.

    ``websites`` is either the websites table (sites with ``geo_enabled``) or
    an explicit list of website ids.
    """
    chosen = chosen_sessions(sessions, websites).where(F.col("city").isNotNull())
    # Repeated deliveries are exact copies, so a hash distinct over the row
    # removes them; copies collapse map-side before the shuffle.
    return chosen.distinct()


def chosen_sessions(sessions: DataFrame, websites) -> DataFrame:
    """Sessions of the chosen websites (a websites table or a list of ids)."""
    if isinstance(websites, DataFrame):
        chosen = sessions.join(enabled_websites(websites), "website_id", "left_semi")
        return chosen.select(*sessions.columns)
    ids = list(websites)
    return sessions.where(F.col("website_id").isin(ids))


def candidate_cities(
    sessions: DataFrame, websites: DataFrame | Iterable[str], country: str = COUNTRY
) -> DataFrame:
    """Distinct non-empty city names of chosen sessions whose country is
    exactly ``country``.

    Distinct names do not depend on repeated deliveries, so this skips the
    per-session de-duplication and reduces straight to names.
    """
    rows = chosen_sessions(sessions, websites).where(
        F.col("city").isNotNull() & (F.col("city") != "") & (F.col("country") == country)
    )
    return rows.select("city").distinct()


def missing_cities(candidates: DataFrame, geo_data: DataFrame) -> DataFrame:
    """Candidates with no exactly equal city in the dimension."""
    return candidates.join(geo_data.select("city"), "city", "left_anti")


def geocode_from_replies(missing: DataFrame, replies: DataFrame) -> DataFrame:
    """Look each missing city up in a table of recorded replies (query -> body).

    A city with no reply gets a NULL body: a failed lookup that does not stop
    the others.
    """
    r = replies.select(F.col("query").alias("city"), "body")
    return missing.join(r, "city", "left").select("city", "body")


def geocode_with(
    missing: DataFrame,
    resolver: Callable[[str], str | None],
    concurrency: int = 8,
) -> DataFrame:
    """Look each missing city up with ``resolver(city) -> reply body``.

    The cities are spread over ``concurrency`` partitions, which caps the
    number of lookups in flight. A resolver that raises counts as a failed
    lookup (NULL body). Lookups have side effects and Spark may rerun a task,
    so callers that use the result twice should checkpoint it first.
    """
    schema = StructType([StructField("city", StringType()), StructField("body", StringType())])

    def lookup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = []
            for city in batch["city"]:
                try:
                    bodies.append(resolver(city))
                except Exception:
                    bodies.append(None)
            yield pd.DataFrame({"city": batch["city"], "body": bodies})

    return missing.repartition(concurrency, "city").mapInPandas(lookup, schema)


def _property(props, key: str):
    """A property of the first feature: '' when the key is absent, NULL when
    it holds null, else its value."""
    present = F.array_contains(F.json_object_keys(props), F.lit(key))
    return (
        F.when(props.isNull() | ~F.coalesce(present, F.lit(False)), F.lit(""))
        .otherwise(F.get_json_object(props, f"$.{key}"))
    )


def parse_geocodes(looked_up: DataFrame) -> DataFrame:
    """Turn each (city, body) reply into a dimension row from its first
    feature, or classify it.

    outcome is 'error' for a NULL or non-JSON body, a reply without a
    features array, or a first feature with fewer than two coordinates;
    'no_match' for an empty features array; otherwise 'ok'. Missing
    properties or geometry count as empty, missing coordinates as [0, 0].
    Coordinates come as [longitude, latitude]. On non-'ok' rows only city and
    outcome are set.
    """
    features = F.when(is_json("body"), F.from_json(F.col("body"), _REPLY_SCHEMA).getField("features"))
    first = F.from_json(F.get(features, 0), _FEATURE_SCHEMA)
    props = first.getField("properties")
    coords = F.coalesce(
        first.getField("geometry").getField("coordinates"),
        F.array(F.lit(0.0), F.lit(0.0)),
    )
    outcome = (
        F.when(features.isNull(), F.lit(ERROR))
        .when(F.size(features) == 0, F.lit(NO_MATCH))
        .when(F.size(coords) < 2, F.lit(ERROR))
        .otherwise(F.lit(OK))
    )
    staged = looked_up.select(
        "city",
        outcome.alias("outcome"),
        _property(props, "countrycode").alias("country_code"),
        _property(props, "state").alias("region"),
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 0).alias("longitude"),
    )
    ok = F.col("outcome") == OK
    return staged.select(
        "city",
        *[F.when(ok, F.col(c)).alias(c) for c in ("country_code", "region", "latitude", "longitude")],
        "outcome",
    )


def insert_missing_geo(parsed: DataFrame, geo_data: DataFrame) -> DataFrame:
    """The rows to append: 'ok' lookups for cities the dimension lacks.

    An existing row always wins, and a city appears at most once even if the
    lookups held it twice.
    """
    ok = parsed.where(F.col("outcome") == OK).select(*GEO_COLUMNS)
    one_per_city = ok.groupBy("city").agg(
        F.min(F.struct(*GEO_COLUMNS[1:])).alias("row")
    ).select("city", "row.*")
    return one_per_city.join(geo_data.select("city"), "city", "left_anti")


def geocode_outcomes(parsed: DataFrame) -> DataFrame:
    """Number of looked-up cities per outcome."""
    return parsed.groupBy("outcome").agg(F.count(F.lit(1)).alias("cities"))


def enrichment_counts(geo_data: DataFrame, sessions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Sizes of one enrichment run's inputs: dimension rows before it, chosen
    sessions and candidate cities. Each count is a single-row aggregate."""
    k = F.lit(1).alias("k")
    g = geo_data.agg(F.count(F.lit(1)).alias("geo_rows")).select(k, "geo_rows")
    s = sessions.agg(F.count(F.lit(1)).alias("session_rows")).select(k, "session_rows")
    c = candidates.agg(F.count(F.lit(1)).alias("candidate_cities")).select(k, "candidate_cities")
    return g.join(s, "k").join(c, "k").select("geo_rows", "session_rows", "candidate_cities")


def new_geo_rows(
    sessions: DataFrame,
    websites: DataFrame | Iterable[str],
    geo_data: DataFrame,
    replies: DataFrame | None = None,
    resolver: Callable[[str], str | None] | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """The rows one enrichment run appends: candidates -> missing -> lookup
    -> parse -> insert-if-absent."""
    missing = missing_cities(candidate_cities(sessions, websites, country), geo_data)
    if replies is not None:
        looked_up = geocode_from_replies(missing, replies)
    elif resolver is not None:
        looked_up = geocode_with(missing, resolver)
    else:
        raise ValueError("pass a replies table or a resolver")
    return insert_missing_geo(parse_geocodes(looked_up), geo_data)


def enrich_geo(
    sessions: DataFrame,
    websites: DataFrame | Iterable[str],
    geo_data: DataFrame,
    replies: DataFrame | None = None,
    resolver: Callable[[str], str | None] | None = None,
    country: str = COUNTRY,
) -> DataFrame:
    """The dimension after one enrichment run: its rows unchanged plus one
    row per newly geocoded city."""
    new = new_geo_rows(sessions, websites, geo_data, replies, resolver, country)
    return geo_data.select(*GEO_COLUMNS).unionByName(new.select(*GEO_COLUMNS))


# Collation under which two city names count as spellings of one city: ICU's
# case-insensitive Unicode comparison (canonically equivalent forms such as
# NFC and NFD compare equal), ignoring trailing spaces.
SPELLING_COLLATION = "UNICODE_CI_RTRIM"


def city_spelling_variants(
    sessions: DataFrame,
    websites: DataFrame | Iterable[str],
    geo_data: DataFrame,
    country: str = COUNTRY,
) -> DataFrame:
    """Cities that appear under more than one spelling among the candidate
    cities and the dimension: case, leading or trailing spaces, or Unicode
    form. The enrichment treats each spelling as its own city (and stores
    each one it geocodes), so this shows where the dimension holds, or will
    hold, several rows for one place.

    One row per group of two or more spellings: ``city`` is the first
    spelling in code-point order, ``spellings`` all of them in that order,
    and ``stored`` how many the dimension holds. Names are reduced to
    distinct spellings before grouping, so a popular city costs one row per
    map task; a group holds only its few spellings.
    """
    names = candidate_cities(sessions, websites, country).select(
        "city", F.lit(0).alias("stored")
    ).unionByName(geo_data.select("city", F.lit(1).alias("stored")))
    spellings = names.groupBy("city").agg(F.max("stored").alias("stored"))
    key = F.collate(F.ltrim(F.col("city")), SPELLING_COLLATION)
    groups = spellings.groupBy(key.alias("_key")).agg(
        F.array_sort(F.collect_list("city")).alias("spellings"),
        F.sum("stored").cast("int").alias("stored"),
    )
    return groups.where(F.size("spellings") > 1).select(
        F.col("spellings")[0].alias("city"), "spellings", "stored"
    )


# Dimension rows that an empty reply left behind.
LEFTOVER = "country_code = '' and latitude = 0 and longitude = 0"


def stale_geo_rows(sessions: DataFrame, websites: DataFrame, geo_data: DataFrame) -> DataFrame:
    """Dimension rows left by empty replies (country '' and coordinates 0, 0),
    with the number of sessions of exactly that city, 0 if none."""
    leftover = geo_data.where(LEFTOVER)
    counts = site_sessions(sessions, websites).groupBy("city").agg(F.count(F.lit(1)).alias("sessions"))
    return leftover.join(counts, "city", "left").select(*geo_data.columns, F.coalesce("sessions", F.lit(0)).alias("sessions"))


def repair_geo_data(
    geo_data: DataFrame,
    replies: DataFrame | None = None,
    resolver: Callable[[str], str | None] | None = None,
) -> DataFrame:
    """The dimension with its leftovers of empty replies looked up again.

    A leftover takes the values of a successful reply and otherwise stays as
    it is, as do all other rows. Only leftovers are looked up.
    """
    cities = geo_data.where(LEFTOVER).select("city").distinct()
    looked_up = geocode_from_replies(cities, replies) if replies is not None else geocode_with(cities, resolver)
    found = parse_geocodes(looked_up).where(F.col("outcome") == OK)
    answers = found.groupBy("city").agg(F.min(F.struct(*GEO_COLUMNS[1:])).alias("answer"))
    stale = F.expr(LEFTOVER) & F.col("answer").isNotNull()
    return geo_data.join(answers, "city", "left").select(
        "city", *[F.when(stale, F.col("answer")[c]).otherwise(F.col(c)).alias(c) for c in GEO_COLUMNS[1:]]
    )


def visitor_map(sessions: DataFrame, websites: DataFrame | Iterable[str], geo_data: DataFrame) -> DataFrame:
    """Sessions of the chosen sites per stored city, with the city's place.

    Cities without coordinates (NULL, or both 0) and cities without sessions
    are left out.
    """
    placed = geo_data.where("latitude is not null and longitude is not null and not (latitude = 0 and longitude = 0)")
    counts = site_sessions(sessions, websites).groupBy("city").agg(F.count(F.lit(1)).alias("sessions"))
    return placed.join(counts, "city").select(*GEO_COLUMNS, "sessions")
