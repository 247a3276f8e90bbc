"""The stored dimension: insert-if-absent, reruns, resume by day, and the
resolver form of the lookup."""

import datetime as dt
import os

import pytest

from apilens.operators import geo
from apilens.plans import geo_jobs
from apilens.sinks.dimension import GeoDimension
from apilens.sources.schemas import GEO_DATA, GEOCODE_REPLIES, SESSIONS, WEBSITES
from apilens.sources.tables import Tables
from helpers import data_dir, rows_of

D = dt.datetime

# Made-up sessions, sites and geocoder replies for the test.
SESSIONS_ROWS = [
    ("s-1", "w1", D(2024, 1, 1, 9), "FR", "Reims"),
    ("s-1", "w1", D(2024, 1, 1, 9), "FR", "Reims"),
    ("s-2", "w1", D(2024, 1, 2, 9), "FR", "Reims"),
    ("s-3", "w1", D(2024, 1, 1, 10), "FR", "Lille"),
    ("s-4", "w1", D(2024, 1, 2, 10), "FR", "paris"),
    ("s-5", "w1", D(2024, 1, 2, 11), "FR", "Nowhere"),
    ("s-6", "w1", D(2024, 1, 3, 11), "FR", "Broken"),
    ("s-7", "w1", D(2024, 1, 3, 12), "FR", "Paris"),
    ("s-8", "w1", D(2024, 1, 3, 12), "FR", ""),
    ("s-9", "w1", D(2024, 1, 3, 12), "BE", "Mons"),
    ("s-10", "w1", D(2024, 1, 3, 12), "FR", None),
    ("s-11", "w2", D(2024, 1, 3, 12), "FR", "Lyon"),
    ("s-12", "w3", D(2024, 1, 3, 12), "FR", "Nantes"),
    ("s-13", "w1", D(2024, 1, 3, 13), "fr", "Brest"),
    ("s-14", "w1", D(2024, 1, 3, 13), "FR", "Reims "),
]
WEBSITES_ROWS = [("w1", True), ("w2", False), ("w3", None)]
GEO_ROWS = [("Paris", "FR", "Île-de-France", 48.85, 2.35)]
REPLIES = [
    ("Reims", '{"features":[{"properties":{"countrycode":"FR","state":"Grand Est"},"geometry":{"coordinates":[4.03,49.26]}},{}]}'),
    ("Lille", '{"features":[{"properties":{"state":null},"geometry":{"coordinates":[3.06,50.63]}}]}'),
    ("paris", '{"features":[{}]}'),
    ("Nowhere", '{"features":[]}'),
    ("Broken", "<html>"),
    ("Reims ", '{"features":[{"geometry":{"coordinates":[1.5]}}]}'),
]


@pytest.fixture
def inputs(spark):
    return (
        spark.createDataFrame(SESSIONS_ROWS, SESSIONS),
        spark.createDataFrame(WEBSITES_ROWS, WEBSITES),
        spark.createDataFrame(GEO_ROWS, GEO_DATA),
        spark.createDataFrame(REPLIES, GEOCODE_REPLIES),
    )


def test_steps(inputs):
    sessions, websites, geo_data, replies = inputs
    assert geo.site_sessions(sessions, websites).count() == 11
    cands = sorted(r.city for r in geo.candidate_cities(sessions, websites).collect())
    assert cands == ["Broken", "Lille", "Nowhere", "Paris", "Reims", "Reims ", "paris"]
    missing = geo.missing_cities(geo.candidate_cities(sessions, websites), geo_data)
    parsed = {r.city: r for r in geo.parse_geocodes(geo.geocode_from_replies(missing, replies)).collect()}
    assert tuple(parsed["Reims"])[1:] == ("FR", "Grand Est", 49.26, 4.03, "ok")
    assert tuple(parsed["Lille"])[1:] == ("", None, 50.63, 3.06, "ok")
    assert tuple(parsed["paris"])[1:] == ("", "", 0.0, 0.0, "ok")
    assert tuple(parsed["Nowhere"])[1:] == (None, None, None, None, "no_match")
    assert tuple(parsed["Broken"])[1:] == (None, None, None, None, "error")
    assert tuple(parsed["Reims "])[1:] == (None, None, None, None, "error")


def test_store_rerun_adds_nothing(spark, inputs, scratch):
    sessions, websites, geo_data, replies = inputs
    store = GeoDimension(spark, os.path.join(scratch, "geo"))
    store.create(geo_data)
    assert geo_jobs.enrich_geo_into(store, sessions, websites, replies=replies) == 3
    assert geo_jobs.enrich_geo_into(store, sessions, websites, replies=replies) == 0
    cities = sorted(r.city for r in store.read().collect())
    assert cities == ["Lille", "Paris", "Reims", "paris"]
    expected = rows_of(geo.enrich_geo(sessions, websites, geo_data, replies=replies))
    assert rows_of(store.read()) == expected


def test_by_day_equals_all_at_once_and_resumes(spark, inputs, scratch):
    sessions, websites, geo_data, replies = inputs
    store = GeoDimension(spark, os.path.join(scratch, "geo"))
    store.create(geo_data)
    # Pretend a stop that marked the first day done without its append.
    store.mark_done("2024-01-01")
    done = geo_jobs.enrich_geo_by_day(store, sessions, websites, replies=replies)
    assert [d for d, _ in done] == ["2024-01-02", "2024-01-03"]
    # The first day processed also inserts what the first day should have.
    assert sorted(r.city for r in store.read().collect()) == ["Lille", "Paris", "Reims", "paris"]
    fresh = GeoDimension(spark, os.path.join(scratch, "geo2"))
    fresh.create(geo_data)
    geo_jobs.enrich_geo_by_day(fresh, sessions, websites, replies=replies)
    assert geo_jobs.enrich_geo_by_day(fresh, sessions, websites, replies=replies) == []
    expected = rows_of(geo.enrich_geo(sessions, websites, geo_data, replies=replies))
    assert rows_of(fresh.read()) == expected


def test_late_city_of_a_finished_day_is_added(spark, inputs, scratch):
    sessions, websites, geo_data, replies = inputs
    store = GeoDimension(spark, os.path.join(scratch, "geo"))
    store.create(geo_data)
    early = sessions.where("city is distinct from 'Reims'")
    geo_jobs.enrich_geo_by_day(store, early, websites, replies=replies)
    assert "Reims" not in {r.city for r in store.read().collect()}
    assert sum(n for _, n in geo_jobs.enrich_geo_by_day(store, sessions, websites, replies=replies)) == 1
    assert rows_of(store.read()) == rows_of(geo.enrich_geo(sessions, websites, geo_data, replies=replies))


def test_resolver_equals_reply_table(spark, inputs):
    sessions, websites, geo_data, replies = inputs
    table = dict(REPLIES)

    def resolver(city):
        if city == "Broken":
            raise ConnectionError("made-up failure for the test")
        return table.get(city)

    a = rows_of(geo.enrich_geo(sessions, websites, geo_data, resolver=resolver))
    b = rows_of(geo.enrich_geo(sessions, websites, geo_data, replies=replies))
    assert a == b


def test_by_day_on_tables_equals_enrich(spark, scratch):
    t = Tables(spark, data_dir("sf0.001"))
    store = GeoDimension(spark, os.path.join(scratch, "geo"))
    store.create(t.geo_data())
    geo_jobs.enrich_geo_by_day(store, t.sessions(), t.websites(), replies=t.geocode_replies())
    expected = rows_of(geo_jobs.enrich_geo(spark, data_dir("sf0.001")))
    assert rows_of(store.read()) == expected


def test_spelling_variants(spark):
    import unicodedata

    # Made-up sessions for the test.
    rows = [
        ("a", "w1", D(2024, 1, 1), "FR", "Évry"),
        ("b", "w1", D(2024, 1, 1), "FR", unicodedata.normalize("NFD", "Évry")),
        ("c", "w1", D(2024, 1, 1), "FR", "évry "),
        ("d", "w1", D(2024, 1, 1), "FR", "Lyon"),
        ("e", "w1", D(2024, 1, 1), "FR", "Paris"),
    ]
    sessions = spark.createDataFrame(rows, SESSIONS)
    websites = spark.createDataFrame(WEBSITES_ROWS, WEBSITES)
    geo_data = spark.createDataFrame([("PARIS", "FR", "", 0.0, 0.0)], GEO_DATA)
    got = {r.city: (r.spellings, r.stored) for r in geo.city_spelling_variants(sessions, websites, geo_data).collect()}
    nfd = unicodedata.normalize("NFD", "Évry")
    assert got == {
        "PARIS": (["PARIS", "Paris"], 1),
        sorted(["Évry", nfd, "évry "])[0]: (sorted(["Évry", nfd, "évry "]), 0),
    }
