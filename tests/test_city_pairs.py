"""Cities that are close to each other, and names that are nearly alike."""

import math
import random
import unicodedata

import pytest

from apilens.operators import city_pairs, geo_sql
from apilens.plans import geo_jobs
from apilens.sources.schemas import GEO_DATA
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearby_cities_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(geo_jobs.nearby_duplicate_cities(spark, folder)), sql_rows(duck(folder), geo_sql.NEARBY_DUPLICATE_CITIES))


def places(spark, rows):
    """A made-up dimension of (city, latitude, longitude)."""
    return spark.createDataFrame([(c, "FR", None, lat, lon) for c, lat, lon in rows], GEO_DATA)


def test_nearby_cities_at_poles_meridian_and_limit(spark):
    degree = math.degrees(1 / 6371)  # one km along a meridian
    rows = [
        ("pole a", 90.0, 0.0), ("pole b", 90 - degree, 137.0), ("east", 10.0, 179.999), ("west", 10.0, -179.999), ("same", 5.0, 5.0), ("Same", 5.0, 5.0),
        ("far", 5 + 2.001 * degree, 5.0), ("near", 5 - 1.999 * degree, 5.0), ("zero a", 0.0, 0.0), ("zero b", 0.0, 0.0), ("on zero", 0.0, 0.001), ("no place", None, 5.0), ("nan", float("nan"), 5.0), ("off", 95.0, 5.0),
    ]
    found = {r[:2]: r[2] for r in rows_of(city_pairs.nearby_duplicate_cities(places(spark, rows)))}
    assert set(found) == {("pole a", "pole b"), ("east", "west"), ("Same", "same"), ("Same", "near"), ("near", "same")}
    assert found["Same", "same"] == 0 and math.isclose(found["pole a", "pole b"], 1, rel_tol=1e-5)


@pytest.mark.parametrize("max_km", [0.5, 300.0])
def test_nearby_cities_equal_all_pairs(spark, max_km):
    pick = random.Random(2)
    rows = [(f"c{i:03}", pick.uniform(-90, 90), pick.uniform(-180, 180)) for i in range(150)]
    rows += [(f"d{i:03}", lat + pick.uniform(-0.004, 0.004), lon) for i, (_, lat, lon) in enumerate(rows) if abs(lat) < 89]

    def apart(a, b):
        u, v = ((math.radians(p[1]), math.radians(p[2])) for p in (a, b))
        return 6371 * math.acos(min(1, math.sin(u[0]) * math.sin(v[0]) + math.cos(u[0]) * math.cos(v[0]) * math.cos(u[1] - v[1])))

    expected = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and apart(a, b) <= max_km}
    found = city_pairs.nearby_duplicate_cities(places(spark, rows), max_km)
    assert {r[:2] for r in rows_of(found)} == expected and len(expected) > 100


def plain(name):
    return unicodedata.normalize("NFC", name).strip(" ").lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(unknown, stored, most=2):
    return sorted((u, s, n) for u in unknown for s in stored if abs(len(plain(u)) - len(plain(s))) <= most and (n := edits(plain(u), plain(s))) <= most)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_misspelled_cities_equal_all_pairs(spark, scale):
    folder = data_dir(scale)
    unknown = [r[0] for r in geo_jobs.missing_cities(spark, folder).collect()]
    stored = [r[0] for r in spark.read.parquet(f"{folder}/geo_data.parquet").select("city").collect()]
    assert rows_of(geo_jobs.misspelled_cities(spark, folder)) == all_pairs(unknown, stored)


@pytest.mark.parametrize("most", [0, 1, 3])
def test_short_and_long_names_lose_no_pair(spark, most):
    pick = random.Random(3)
    names = ["", " ", "a", "É", "É", "ab", "ba", "Saint-Étienne", "saint-etienne ", "x" * 300, "x" * 298 + "yy", "𝔘lm", "Ulm"]
    names += ["".join(pick.choices("abé", k=pick.randint(0, 9))) for _ in range(60)]
    unknown, stored = sorted(set(names[::2])), sorted(set(names[1::2]))
    found = city_pairs.misspelled_cities(spark.createDataFrame([(u,) for u in unknown], "city string"), places(spark, [(s, 1.0, 1.0) for s in stored]), most)
    assert rows_of(found) == all_pairs(unknown, stored, most)
