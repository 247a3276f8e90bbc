"""Common request paths, related restaurants, replays under another quota, and the traffic forecast."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from apilens.operators import forecast, quota, request_paths, restaurants, usage_sql
from apilens.operators.usage import endpoint_of
from apilens.plans import reports
from apilens.sources.schemas import REQUEST_LOGS
from helpers import assert_same_rows, data_dir, duck, rows_of, sql_rows

T = dt.datetime(2025, 10, 1, 23, 50)
SECOND = dt.timedelta(seconds=1)


def log(spark, rows):
    """A made-up log of (log_id, created_at, client, path, limit)."""
    full = [(i, at, at or T, ip, "GET", path, 200, "v1", None, limit, 1, 1, None) for i, at, ip, path, limit in rows]
    return spark.createDataFrame(full, REQUEST_LOGS)


def plain_paths(rows, min_share=1, idle=dt.timedelta(minutes=30)):
    """Common sequences by listing every part of every visit. Rows: (log_id, created_at, client, endpoint)."""
    visits, last = [], {}
    for _, at, ip, endpoint in sorted(set(rows), key=lambda r: (r[1], r[0])):
        if ip not in last or at - last[ip][0] > idle:
            last[ip] = [at, []]
            visits.append(last[ip][1])
        last[ip][0] = at
        if endpoint is not None and last[ip][1][-1:] != [endpoint]:
            last[ip][1].append(endpoint)
    visits = [v for v in visits if len(v) > 1]
    found, length = Counter(), 2
    while True:
        parts = Counter(p for v in visits for p in {tuple(v[i : i + length]) for i in range(len(v) - length + 1)})
        common = {p: n for p, n in parts.items() if 100 * n >= min_share * len(visits)}
        if not common:
            return sorted(found.items())
        found.update(common)
        length += 1


def paths_of(df):
    return sorted((tuple(r.endpoints), r.visits) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_common_paths_equal_a_plain_count(spark, scale):
    logs = reports.scan_request_logs(spark, data_dir(scale))
    known = logs.where("hashed_ip is not null and created_at is not null")
    rows = [tuple(r) for r in known.select("log_id", "created_at", "hashed_ip", endpoint_of("path")).collect()]
    expected = plain_paths(rows)
    assert expected and paths_of(request_paths.common_request_paths(logs)) == expected


def test_paths_cross_stretches_skip_null_and_merge_repeats(spark):
    pick = random.Random(3)
    rows = [(i, T + SECOND * pick.randint(0, 9_000), pick.choice("aaab"), pick.choice(["/x", "/x", "/y", "/z", None]), None) for i in range(300)]
    expected = plain_paths([r[:4] for r in rows], 8, SECOND * 40)
    logs = log(spark, rows + rows[:9] + [(900, None, "a", "/x", 1), (901, T, None, "/x", 1)])
    assert len(expected) > 3
    assert paths_of(request_paths.common_request_paths(logs, 8, SECOND * 40)) == expected
    assert paths_of(request_paths.common_request_paths(logs.where("false"))) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_related_restaurants_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(reports.related_restaurants(spark, folder)), sql_rows(duck(folder), usage_sql.RELATED_RESTAURANTS))


def test_which_paths_make_a_restaurant_known(spark):
    paths = ["/v1/restaurants/1", "/v2/restaurants/01/", "/v1/restaurants/2/menu\n/x", "/v1/restaurants/3x", "/V1/restaurants/4", "/v1/restaurants/5\n", "/v3/restaurants/6", None]
    got = restaurants.related_restaurants(log(spark, [(i, T, "a", p, None) for i, p in enumerate(paths)]))
    assert {r.restaurant for r in got.collect()} == {"1", "01", "2"}


def plain_replay(rows, capacity, refill):
    """One request after the other. Rows: (log_id, created_at, client)."""
    unit, state, result = refill // dt.timedelta(microseconds=1), {}, defaultdict(lambda: [0, 0, None])
    for _, at, ip in sorted(set(rows), key=lambda r: r[1]):
        level, since = state.get(ip, (capacity * unit, at))
        level = min(capacity * unit, level + (at - since) // dt.timedelta(microseconds=1))
        row = result[ip]
        row[0] += 1
        if level >= unit:
            level -= unit
        else:
            row[1] += 1
            row[2] = row[2] or at
        state[ip] = level, at
    return sorted((ip, *row) for ip, row in result.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_one_request_after_the_other(spark, scale):
    logs = reports.scan_request_logs(spark, data_dir(scale))
    known = logs.where("hashed_ip is not null and created_at is not null and ratelimit_limit >= 0")
    rows = [tuple(r) for r in known.select("log_id", "created_at", "hashed_ip").collect()]
    assert rows_of(reports.quota_replay(spark, data_dir(scale))) == plain_replay(rows, 5, dt.timedelta(hours=6))


@pytest.mark.parametrize("capacity, refill, stretch", [(1, 7, 60), (3, 11, 5), (4, 2, 30), (2, 100, 1000)])
def test_replay_does_not_depend_on_stretches(spark, capacity, refill, stretch):
    pick = random.Random(capacity)
    rows = [(i, T + SECOND * pick.choice([pick.randint(0, 900), pick.randint(0, 9_000) / 7]), pick.choice("aaab"), "/", 1) for i in range(400)]
    odd = [(900, T, "a", "/", -1), (901, T, "a", "/", None), (902, None, "a", "/", 1), (903, T, None, "/", 1), (904, T, "c", "/", 0)]
    expected = plain_replay([r[:3] for r in rows + odd[-1:]], capacity, SECOND * refill)
    got = quota.quota_replay(log(spark, rows + rows[:5] + odd), capacity, SECOND * refill, SECOND * stretch)
    assert rows_of(got) == expected


def test_levels_need_few_pieces():
    pick = random.Random(5)
    requests = [(at, pick.randint(1, 2)) for at in sorted(pick.sample(range(100_000), 3_000))]
    assert len(quota.level_pieces(requests, 5, 1_000)) <= 12


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_week(spark, scale):
    cutoff = dt.datetime(2025, 12, 1)
    actual = dict(reports.hourly_requests(spark, data_dir(scale)).collect())
    expected = dict(reports.traffic_forecast(spark, data_dir(scale)).collect())
    hours = [cutoff + dt.timedelta(hours=i) for i in range(336)]
    assert sorted(expected) == hours and min(expected.values()) >= 0
    error = sum((expected[h] - actual.get(h, 0)) ** 2 for h in hours)
    repeated = sum((actual.get(cutoff - dt.timedelta(hours=168 - i % 168), 0) - actual.get(h, 0)) ** 2 for i, h in enumerate(hours))
    assert error <= 0.8 * repeated


def test_forecast_of_short_and_empty_histories(spark):
    rows = [(i, T - dt.timedelta(days=i % 2), "a", "/", 1) for i in range(6)]
    late = [(9, T + dt.timedelta(days=1), "a", "/", 1), rows[0]]
    cutoff = dt.datetime(2025, 10, 2)
    got = rows_of(forecast.traffic_forecast(log(spark, rows + late), cutoff, 7))
    assert [r[1] for r in got] == [3.0 if h % 24 == 23 else 0.0 for h in range(168)]
    none = forecast.traffic_forecast(log(spark, late[:1]), cutoff, 1).collect()
    assert [r.expected for r in none] == [0.0] * 24
