"""Geo enrichment steps equal their independent SQL statements."""

import pytest

from apilens.operators import geo_sql
from apilens.plans import geo_jobs
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows

CASES = {
    "site_sessions": geo_sql.SITE_SESSIONS,
    "candidate_cities": geo_sql.CANDIDATE_CITIES,
    "missing_cities": geo_sql.MISSING_CITIES,
    "geocode_cities": geo_sql.GEOCODE_CITIES,
    "parse_geocodes": geo_sql.PARSE_GEOCODES,
    "insert_missing_geo": geo_sql.INSERT_MISSING_GEO,
    "geocode_outcomes": geo_sql.GEOCODE_OUTCOMES,
    "enrichment_counts": geo_sql.ENRICHMENT_COUNTS,
    "enrich_geo": geo_sql.ENRICH_GEO,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_geo_step_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    actual = rows_of(getattr(geo_jobs, name)(spark, folder))
    assert_same_rows(actual, sql_rows(duck(folder), CASES[name]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spelling_variants_match_sql(spark, scale):
    folder = data_dir(scale)
    actual = rows_of(geo_jobs.city_spelling_variants(spark, folder))
    assert actual, "the tables hold spelling variants"
    assert_same_rows(actual, sql_rows(duck(folder), geo_sql.CITY_SPELLING_VARIANTS))
