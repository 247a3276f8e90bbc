"""Active clients by period, from stored daily summaries."""

import datetime as dt

from pyspark.sql import functions as F

from apilens.sinks.daily_clients import DailyClients, trailing_periods
from apilens.sources.schemas import REQUEST_LOGS
from apilens.sources.tables import Tables
from helpers import data_dir, duck, rows_of

EXACT = """
WITH seen AS (SELECT DISTINCT created_at::DATE AS day, hashed_ip FROM request_logs WHERE created_at IS NOT NULL),
periods AS (SELECT DISTINCT day AS last_day, days FROM seen, (VALUES (1), (7), (30)) AS l(days))
SELECT last_day, days, count(DISTINCT hashed_ip) FROM periods JOIN seen ON day <= last_day AND day > last_day - days
GROUP BY 1, 2"""


def test_estimates_stay_close_and_deliveries_may_repeat(spark, scratch):
    folder = data_dir("sf0.1")
    logs, store = Tables(spark, folder).request_logs(), DailyClients(spark, f"{scratch}/clients")
    late = F.col("log_id") % 3 == 0
    for part in (logs.where(~late), logs.where(late), logs.where(late)):
        store.add(part)
    found = {r[:2]: r[2] for r in rows_of(store.active(trailing_periods(store.read().select("day"))))}
    exact = {r[:2]: r[2] for r in duck(folder).execute(EXACT).fetchall()}
    assert found.keys() == exact.keys() and len(exact) > 300
    assert all(abs(found[k] - n) <= (1 if n < 20 else 0.05 * n) for k, n in exact.items())


def test_silent_days_and_unknown_clients(spark, scratch):
    at = lambda d: dt.datetime(2025, 10, d, 12)
    rows = [(i, t, at(9), ip, "GET", "/", 200, "v1", None, 1, 1, 1, None) for i, (t, ip) in enumerate([(at(1), "a"), (at(1), "b"), (at(4), "a"), (at(5), None), (None, "z")])]
    store = DailyClients(spark, f"{scratch}/few")
    day = lambda d: dt.date(2025, 10, d)
    periods = spark.createDataFrame([(day(2), day(3)), (day(1), day(5)), (day(4), day(5)), (day(5), day(5)), (day(5), day(5))], "first_day date, last_day date")
    assert {r[2] for r in rows_of(store.active(periods))} == {0}
    store.add(spark.createDataFrame(rows, REQUEST_LOGS))
    assert rows_of(store.active(periods)) == [(day(3), 2, 0), (day(5), 1, 0), (day(5), 2, 1), (day(5), 5, 2)]
