"""Streaming reports: late rows counted in their own bucket, copies counted
once, and a restart from the checkpoint loses and repeats nothing."""

import datetime as dt
import os


from apilens.operators import traffic
from apilens.sources.schemas import REQUEST_LOGS
from apilens.streaming import reports as sr
from apilens.streaming import seen as seen_rows
from apilens.streaming.seen import SeenRows
from helpers import rows_of

T = dt.datetime


def _log(i, created, received, ip="a", status=200, limit=100, method="GET"):
    return (i, created, received, ip, method, "/v1/x", status, "v1", None, limit, 1, 10, None)


# Made-up deliveries for the test, in arrival order.
FIRST = [
    _log(1, T(2025, 10, 1, 9, 5), T(2025, 10, 1, 9, 5)),
    _log(2, T(2025, 10, 1, 9, 50), T(2025, 10, 1, 9, 51), ip="b", status=500),
    _log(3, T(2025, 10, 1, 10, 1), T(2025, 10, 1, 10, 2), ip=None, status=None),
]
SECOND = [
    # A copy of delivery 3, redelivered with the same arrival time.
    _log(3, T(2025, 10, 1, 10, 1), T(2025, 10, 1, 10, 2), ip=None, status=None),
    # A row that arrives two days late.
    _log(4, T(2025, 10, 1, 9, 30), T(2025, 10, 3, 9, 0), ip="c", status=404, method="get"),
    _log(5, None, T(2025, 10, 3, 9, 1), ip="a", limit=-1),
]
THIRD = [_log(6, T(2025, 10, 3, 8, 0), T(2025, 10, 3, 10, 0), ip="a")]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, REQUEST_LOGS).coalesce(1).write.parquet(os.path.join(folder, name))


def _run(spark, landing, report, root):
    stream = sr.log_stream(spark, os.path.join(landing, "*"), files_per_batch=1)
    return rows_of(sr.run_until_caught_up(stream, report, os.path.join(root, "t"), os.path.join(root, "c")))


def test_restart_resumes_without_loss_or_repeat(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "b=1", FIRST)
    reports = {
        "total": (sr.TOTAL_REQUESTS, traffic.total_requests),
        "hourly": (sr.HOURLY_REQUESTS, traffic.hourly_requests),
        "errors": (sr.HOURLY_ERROR_RATE, traffic.hourly_error_rate),
        "visitors": (sr.HOURLY_UNIQUE_VISITORS, traffic.hourly_unique_visitors),
        "status": (sr.STATUS_BREAKDOWN, traffic.status_breakdown),
        "daily": (sr.DAILY_STATUS_BREAKDOWN, traffic.daily_status_breakdown),
        "method": (sr.REQUESTS_BY_METHOD, traffic.requests_by_method),
    }
    for name, (report, _) in reports.items():
        _run(spark, landing, report, os.path.join(scratch, name))
    _land(spark, landing, "b=2", SECOND)
    _land(spark, landing, "b=3", THIRD)
    every = spark.createDataFrame(FIRST + SECOND + THIRD, REQUEST_LOGS)
    for name, (report, batch) in reports.items():
        got = _run(spark, landing, report, os.path.join(scratch, name))
        assert got == rows_of(batch(every)), name
    # Running again with nothing new changes nothing.
    assert _run(spark, landing, sr.TOTAL_REQUESTS, os.path.join(scratch, "total")) == [(1, 6)]


def test_replayed_batch_is_skipped(spark, scratch):
    stream_root = os.path.join(scratch, "t")
    table = sr.AdditiveTable(
        spark, stream_root, "id", ["total"], lambda s: s.createDataFrame([], "id int, total bigint")
    )
    one = spark.createDataFrame([(1, 5)], "id int, total bigint")
    table.apply(one, 0)
    table.apply(one, 1)
    table.apply(one, 1)
    assert [tuple(r) for r in table.read().collect()] == [(1, 10)]


def test_late_row_lands_in_its_hour(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "b=1", FIRST)
    _land(spark, landing, "b=2", SECOND)
    got = dict(_run(spark, landing, sr.HOURLY_REQUESTS, os.path.join(scratch, "h")))
    assert got[T(2025, 10, 1, 9)] == 3
    assert got[None] == 1
    assert sum(got.values()) == 5


def test_seen_rows(spark, scratch):
    """A batch that stopped before its counts were saved counts when repeated; later copies don't."""
    seen = SeenRows(spark, os.path.join(scratch, "seen"), ["hour", "client"])
    hours = [T(2025, 10, 1, 9), T(2025, 10, 2, 9), None]
    rows = spark.createDataFrame([(h, c) for h in hours for c in ("a", None)] * 2, "hour timestamp_ntz, client string")
    once = rows_of(rows.distinct())
    assert rows_of(seen.add(rows, "hour", 0)) == once
    assert rows_of(seen.add(rows, "hour", 0)) == once
    assert seen.add(rows, "hour", 1).count() == 0
    later = rows.union(spark.createDataFrame([(hours[0], "b")], rows.schema))
    assert rows_of(seen.add(later, "hour", 2)) == [(hours[0], "b")]
    assert seen.add(rows.where("false"), "hour", 3).count() == 0


def test_many_small_batches_open_few_files(spark, scratch, monkeypatch):
    """Merged folders take the place of single batches; a merge that stopped half way changes nothing."""
    monkeypatch.setattr(seen_rows, "MERGED", 3)
    seen = SeenRows(spark, os.path.join(scratch, "seen"), ["hour", "client"], files_per_day=1)
    hour = T(2025, 10, 1, 9)
    batch = lambda *clients: spark.createDataFrame([(hour, c) for c in clients], "hour timestamp_ntz, client int")
    for i in range(14):
        assert rows_of(seen.add(batch(i, i, max(0, i - 5)), "hour", i)) == [(hour, i)], i
    day = (hour - T(1970, 1, 1)).days
    folders = seen._folders(day, 14)
    assert all(len(f) <= 3 for f in folders) and len(folders) == 3
    assert sorted(r.client for r in seen._keys([p for f in folders for p in f], "seen_hour long, hour timestamp_ntz, client int").collect()) == list(range(14))
    # Left from a stop during a merge: no marker of success.
    half = os.path.join(scratch, "seen", "merged", str(day), "3-13-stopped")
    os.makedirs(half)
    assert seen._folders(day, 14) == [*folders, []]
    assert seen.add(batch(*range(14)), "hour", 14).count() == 0
    assert rows_of(seen.add(batch(3, 20), "hour", 15)) == rows_of(seen.add(batch(3, 20), "hour", 15)) == [(hour, 20)]
