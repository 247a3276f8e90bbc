"""Hand-computed answers for the job-run reports: a run across midnight,
a run that ends before it starts, NULL counters and NULL requests."""

import datetime as dt

import pytest

from apilens.operators import jobs
from apilens.sources.schemas import ENTITIES, TASKS

T = dt.datetime


def _task(i, start, end, requests, menus=(None, None), regions=(None, None)):
    counters = []
    for e in ENTITIES:
        pair = {"menus": menus, "regions": regions}.get(e, (None, None))
        counters.extend(pair)
    return (i, start, end, requests, *counters)


@pytest.fixture
def tasks(spark):
    # Made-up runs for the test.
    rows = [
        _task(1, T(2024, 1, 1, 23, 59, 30), T(2024, 1, 2, 0, 0, 30, 500000), 10, menus=(5, 8)),
        _task(2, T(2024, 1, 2, 8), T(2024, 1, 2, 8, 0, 10), None, menus=(8, 7)),
        _task(3, T(2024, 1, 2, 9), T(2024, 1, 2, 9, 0, 20), 5, menus=(None, 100)),
        _task(4, T(2024, 1, 2, 10), None, 99, menus=(0, 50)),
        _task(5, None, T(2024, 1, 3, 1), 7),
        _task(6, T(2024, 1, 3, 12), T(2024, 1, 3, 11, 59), None, regions=(2147483647, -2147483648)),
    ]
    return spark.createDataFrame(rows, TASKS)


def by_key(df):
    return {r[0]: r for r in df.collect()}


def test_completed(tasks):
    assert sorted(r.task_id for r in jobs.completed_tasks(tasks).collect()) == [1, 2, 3, 6]


def test_duration_by_start_day(tasks):
    got = {k: r.avg_seconds for k, r in by_key(jobs.daily_task_duration(tasks)).items()}
    assert got == {T(2024, 1, 1): 60.5, T(2024, 1, 2): 15.0, T(2024, 1, 3): -60.0}


def test_finish_date_reports(tasks):
    d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert {k: r.requests for k, r in by_key(jobs.daily_task_requests(tasks)).items()} == {d2: 15, d3: None}
    assert {k: r.tasks for k, r in by_key(jobs.daily_task_count(tasks)).items()} == {d2: 3, d3: 1}
    deltas = by_key(jobs.daily_task_deltas(tasks))
    assert deltas[d2].menus == 2 and deltas[d2].dishes is None
    # Computed per row in 64 bits: no overflow.
    assert deltas[d3].regions == -4294967295
    summary = by_key(jobs.daily_task_summary(tasks))
    assert (summary[d2].tasks, summary[d2].requests, summary[d2].menus) == (3, 15, 2)


def test_empty(spark):
    empty = spark.createDataFrame([], TASKS)
    for report in (jobs.daily_task_duration, jobs.daily_task_count, jobs.daily_task_summary):
        assert report(empty).count() == 0
