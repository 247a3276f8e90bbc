"""Usage reports, the visitor map, the log archive, dimension repair and journaled runs."""

import datetime as dt
import json

import pytest

from apilens.operators import geo, geo_sql, traffic, usage, usage_sql
from apilens.plans import geo_jobs, reports, runs
from apilens.plans.schedule import StampStore
from apilens.sinks.dimension import GeoDimension
from apilens.sinks.log_archive import LogArchive
from apilens.sources.schemas import GEO_DATA, REQUEST_LOGS
from apilens.sources.tables import Tables
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows

CASES = {
    "endpoint_usage": usage_sql.ENDPOINT_USAGE,
    "menu_demand": usage_sql.MENU_DEMAND,
    "client_retention": usage_sql.CLIENT_RETENTION,
    "service_incidents": usage_sql.SERVICE_INCIDENTS,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_usage_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(getattr(reports, name)(spark, folder)), sql_rows(duck(folder), CASES[name]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visitor_map_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(geo_jobs.visitor_map(spark, folder)), sql_rows(duck(folder), geo_sql.VISITOR_MAP))


def log(spark, rows):
    """A made-up log of (log_id, created_at, client, path, status)."""
    full = [(i, at, at and at + dt.timedelta(hours=2), ip, "GET", path, status, "v1", None, 100, 1, 10, None) for i, at, ip, path, status in rows]
    return spark.createDataFrame(full, REQUEST_LOGS)


def test_menus_need_a_whole_path_and_a_real_date(spark):
    at = dt.datetime(2025, 10, 1, 9)
    paths = ["/v1/restaurants/07/menu/2025-10-02", "/v1/restaurants/07/menu/2025-10-02/", "/v1/restaurants/07/menu/2025-02-30", "/v1/restaurants/07/menu/0000-01-01",
             "/V1/restaurants/07/menu/2025-10-02", "/v1/restaurants/07/menu/2025-10-02\n", "/v1/restaurants/07/menu/2025-10-02//", None]
    logs = log(spark, [(i, at, None, p, 200) for i, p in enumerate(paths)])
    assert rows_of(usage.menu_demand(logs)) == [("07", dt.date(2025, 10, 2), 2, 0)]


def test_incident_crosses_midnight_and_ends_at_a_silent_hour(spark):
    hour = lambda d, h: dt.datetime(2025, 10, d, h, 30)
    rows = [(1, hour(1, 23), "a", "/", 503), (2, hour(2, 0), "a", "/", 500), (3, hour(2, 2), None, "/", 500), (3, hour(2, 2), None, "/", 500), (4, hour(2, 5), "a", "/", None), (5, None, "a", "/", 500)]
    rows += [(10 + i, hour(2, 0), "b", "/", 200) for i in range(9)] + [(30 + i, hour(2, 1), "b", "/", 200 if i else 500) for i in range(11)]
    start = lambda d, h: dt.datetime(2025, 10, d, h)
    assert rows_of(usage.service_incidents(log(spark, rows))) == [(start(1, 23), start(2, 0), 11, 2, 1), (start(2, 2), start(2, 2), 1, 1, 0)]


def test_archive_holds_each_request_once(spark, scratch):
    logs = Tables(spark, data_dir("sf0.001")).request_logs()
    archive = LogArchive(spark, f"{scratch}/archive")
    half = logs.where("log_id % 2 = 0")
    archive.add(half)  # as after a stop part way
    first = rows_of(archive.archive(logs))
    assert rows_of(archive.archive(logs)) == first
    assert rows_of(archive.read().drop("day")) == rows_of(logs.distinct())
    total = traffic.total_requests(logs).first().total
    assert sum(r[1] for r in first) == total and sum(r[2] for r in first) == logs.count() - total
    assert archive.read().where("day is distinct from to_date(created_at)").isEmpty()


def test_archive_counts_late_requests(spark, scratch):
    rows = [(1, dt.datetime(2025, 10, 1, 23), "a", "/", 200), (2, dt.datetime(2025, 10, 1, 9), "a", "/", 200), (2, dt.datetime(2025, 10, 1, 9), "a", "/", 200), (3, None, "a", "/", 200)]
    found = rows_of(LogArchive(spark, f"{scratch}/archive").archive(log(spark, rows)))
    assert set(found) == {(dt.date(2025, 10, 1), 2, 1, 1), (None, 1, 0, 0)}


def reply(country, *place):
    return json.dumps({"features": [{"properties": {"countrycode": country, "state": "S"}, "geometry": {"coordinates": place}}]})


def test_repair_changes_only_leftovers(spark, scratch):
    rows = [("a", "", "", 0.0, 0.0), ("b", "", "", 0.0, 0.0), ("c", "FR", "", 0.0, 0.0), ("d", "", "", None, 0.0)]
    store, repaired = GeoDimension(spark, f"{scratch}/old"), GeoDimension(spark, f"{scratch}/new")
    store.create(spark.createDataFrame(rows, GEO_DATA))
    replies = spark.createDataFrame([("a", reply("FR", 2.0, 1.0)), ("c", reply("DE", 2.0, 1.0)), ("d", reply("DE", 2.0, 1.0))], "query string, body string")
    found = rows_of(geo_jobs.repair_geo_into(store, repaired, replies))
    assert set(found) == {("a", "FR", "S", 1.0, 2.0), *rows[1:]}
    assert set(rows_of(store.read())) == set(rows)
    assert rows_of(geo.repair_geo_data(repaired.read(), replies)) == found


def test_journal_tells_each_outcome(spark, scratch):
    now = dt.datetime(2025, 12, 31, 22, 30)
    tables = Tables(spark, data_dir("sf0.001"))
    tables.report_intervals = lambda: spark.createDataFrame([("total_requests", 5), ("status_200", 5), ("no_such", 5), ("not a name", 5)], "report string, interval_minutes int")
    stamps, store = StampStore(spark, f"{scratch}/stamps"), GeoDimension(spark, f"{scratch}/geo")
    stamps.create(spark.createDataFrame([("status_200", "2025-12-31T22:29:00")], "report string, refreshed_at string"))
    store.create(tables.geo_data())
    site = geo.enabled_websites(tables.websites()).first().website_id
    missing = {r.city for r in geo.missing_cities(geo.candidate_cities(tables.sessions(), [site]), store.read()).collect()}
    lost, answer = min(missing), reply("FR", 2.0, 1.0)

    def lookup(city):
        if city == lost:
            raise OSError("no answer")
        return answer

    held = store.read().count()
    found = {(r.step, r.name): (r.outcome, r.rows) for r in runs.journaled_run(tables, stamps, f"{scratch}/reports", store, now, [site], lookup).collect()}
    expected = {"total_requests": ("refreshed", 1), "status_200": ("fresh", None), "no_such": ("unknown", None), "not a name": ("invalid", None)}
    assert {n: v for (step, n), v in found.items() if step == "refresh"} == expected
    assert {n: v[0] for (step, n), v in found.items() if step == "lookup"} == {c: "error" if c == lost else "ok" for c in missing}
    assert store.read().count() == held + len(missing) - 1
    assert dict(stamps.read().collect())["status_200"] == "2025-12-31T22:29:00"
