"""Client visits, age of the data, and latency while imports run."""

import datetime as dt
import random

import pytest

from apilens.operators import imports, usage_sql, visits
from apilens.plans import reports
from apilens.sources.schemas import REQUEST_LOGS, TASKS
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows

CASES = {
    "client_visits": usage_sql.CLIENT_VISITS,
    "data_age_at_request": usage_sql.DATA_AGE_AT_REQUEST,
    "requests_during_imports": usage_sql.REQUESTS_DURING_IMPORTS,
}
T = dt.datetime(2025, 10, 1, 23, 50)
MICRO = dt.timedelta(microseconds=1)
MINUTES = lambda n: dt.timedelta(minutes=n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(getattr(reports, name)(spark, folder)), sql_rows(duck(folder), CASES[name]))


def log(spark, rows):
    """A made-up log of (log_id, created_at, client, limit, latency)."""
    full = [(i, at, T, ip, "GET", "/", 200, "v1", None, limit, 1, ms, None) for i, at, ip, limit, ms in rows]
    return spark.createDataFrame(full, REQUEST_LOGS)


def runs(spark, times):
    """Made-up import runs of (start, end)."""
    rest = [None] * (len(TASKS.names) - 3)
    return spark.createDataFrame([(i, a, b, *rest) for i, (a, b) in enumerate(times)], TASKS)


def test_a_pause_of_exactly_the_limit_goes_on(spark):
    times = [T, T + MINUTES(30), T + MINUTES(60), T + MINUTES(90) + MICRO, T + MINUTES(90) + MICRO]
    rows = [(i, t, "a", 100, 1) for i, t in enumerate(times)]
    rows += [rows[0], (9, None, "a", 100, 1), (10, T, None, 100, 1), (11, T, "b", -1, 1)]
    random.Random(0).shuffle(rows)
    late = T + MINUTES(90) + MICRO
    assert rows_of(visits.client_visits(log(spark, rows))) == [("a", T, T + MINUTES(60), 3), ("a", late, late, 2), ("b", T, T, 1)]


def test_visits_equal_a_plain_scan_for_any_pause(spark):
    pick = random.Random(1)
    rows = [(i, T + dt.timedelta(seconds=pick.randint(0, 40_000) / 4), pick.choice("aaaab"), 100, 1) for i in range(600)]
    for idle in (dt.timedelta(seconds=7), dt.timedelta(minutes=2)):
        expected = []
        for client in "ab":
            for at in sorted(r[1] for r in rows if r[2] == client):
                if expected and expected[-1][0] == client and at - expected[-1][2] <= idle:
                    expected[-1][2:] = [at, expected[-1][3] + 1]
                else:
                    expected.append([client, at, at, 1])
        assert rows_of(visits.client_visits(log(spark, rows), idle)) == [tuple(v) for v in expected]


def test_age_is_carried_over_minutes_days_and_silent_hours(spark):
    ends = [T, T + MICRO * 5, T + MINUTES(1), T + dt.timedelta(days=3)]
    tasks = runs(spark, [(T - MINUTES(3), e) for e in ends] + [(None, T + MINUTES(20)), (T + MINUTES(9), T + MINUTES(8))])
    at = [T - MICRO, T, T + MICRO * 4, T + MICRO * 6, T + MINUTES(7), T + MINUTES(8), T + dt.timedelta(days=2), T + dt.timedelta(days=9)]
    done = [*ends, T + MINUTES(8)]
    by_hour = {}
    for t in at:
        ages = [(t - e).total_seconds() for e in done if e <= t]
        by_hour.setdefault(t.replace(minute=0, second=0, microsecond=0), []).append(min(ages, default=None))
    mean = lambda x: sum(x) / len(x) if x else None
    expected = [(h, len(a), mean([x for x in a if x is not None]), max((x for x in a if x is not None), default=None)) for h, a in sorted(by_hour.items())]
    logs = log(spark, [(i, t, "a", 100, 1) for i, t in enumerate(at)] + [(0, at[0], "a", 100, 1), (99, None, "a", 100, 1)])
    assert_same_rows(rows_of(imports.data_age_at_request(logs, tasks)), expected)
    none = imports.data_age_at_request(logs, tasks.where("false"))
    assert {r[2:] for r in rows_of(none)} == {(None, None)}


def test_overlapping_runs_count_a_request_once(spark):
    tasks = runs(spark, [(T, T + MINUTES(20)), (T + MINUTES(5), T + MINUTES(15)), (T + MINUTES(20), T + MINUTES(25)), (T + MINUTES(40), T + MINUTES(40)), (T + MINUTES(45), T + MINUTES(41)), (T, None)])
    at = [T - MICRO, T, T + MINUTES(12), T + MINUTES(20), T + MINUTES(25), T + MINUTES(40), T + MINUTES(43)]
    logs = log(spark, [(i, t, "a", 0, i) for i, t in enumerate(at)] + [(50, T, "a", None, 1), (51, T, "a", -1, 1), (52, T, "a", 5, None), (2, at[2], "a", 0, 2)])
    assert rows_of(imports.requests_during_imports(logs, tasks)) == [(0, False, 3, 5.0), (0, True, 2, 2.5), (23, False, 1, 0.0), (23, True, 2, 1.0)]
