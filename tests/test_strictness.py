"""Texts that lenient parsers accept, and rows that arrive out of turn. All values are made up."""

import datetime as dt
import os

import pytest

from apilens.operators import geo, traffic
from apilens.plans import incremental, schedule
from apilens.sources.schemas import REQUEST_LOGS
from apilens.streaming import reports as streams
from helpers import rows_of

NOT_JSON = ["{'a':1}", '{"a":1} x}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1', "", '{"a":1}]', '[{"a":1}', "a"]
T = dt.datetime


def log_row(log_id, received, params=None):
    return (log_id, received, received, "ip", "GET", "/", 200, "v1", None, 100, 1, 10, params)


def test_only_strict_json_has_parameter_names(spark):
    rows = [log_row(i, T(2025, 10, 1), p) for i, p in enumerate([*NOT_JSON, ' {"ok": {"a": 1}, "ok": 2} ', "[]", "4", "null"])]
    logs = spark.createDataFrame(rows, REQUEST_LOGS)
    assert [tuple(r) for r in traffic.top_params(logs).collect()] == [("ok", 1)]


def test_geocoder_replies_are_strict_json_and_only_the_first_feature_counts(spark):
    good = '{"properties": {"countrycode": "FR", "state": "X"}, "geometry": {"coordinates": [2.0, 48.0]}}'
    bodies = {
        "ok": '{"features": [%s]}' % good, "bad second": '{"features": [%s, {"geometry": 5}]}' % good, "trailing": '{"features": [%s]} x' % good,
        "quotes": "{'features': []}", "none": '{"features": []}', "html": "<html>", "null": None,
    }
    found = {r.city: (r.outcome, r.latitude) for r in geo.parse_geocodes(spark.createDataFrame(list(bodies.items()), "city string, body string")).collect()}
    assert found == {
        "ok": ("ok", 48.0), "bad second": ("ok", 48.0), "trailing": ("error", None), "quotes": ("error", None), "none": ("no_match", None),
        "html": ("error", None), "null": ("error", None),
    }


def test_names_and_stamps_match_to_the_end(spark):
    intervals = spark.createDataFrame([("a", 5), ("b\n", 5)], "report string, interval_minutes int")
    stamps = spark.createDataFrame([("a", "2025-10-01T00:00:00\n")], "report string, refreshed_at string")
    assert [tuple(r) for r in schedule.due_reports(intervals, stamps, T(2025, 10, 1)).collect()] == [("a", 5, None, True)]


def test_total_requests_reads_the_id_alone(spark, scratch):
    path = os.path.join(scratch, "logs")
    spark.createDataFrame([log_row(1, T(2025, 10, 1))], REQUEST_LOGS).write.parquet(path)
    plan = traffic.total_requests(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<log_id:bigint>" in plan


def test_a_later_cutoff_skips_nothing(spark, scratch):
    logs = spark.createDataFrame([log_row(i, T(2025, 10, 1, i)) for i in (1, 5, 9)], REQUEST_LOGS)
    report = incremental.IncrementalReport(spark, os.path.join(scratch, "r"), incremental.HOURLY_REQUESTS)
    report.initialize(logs, T(2025, 10, 1, 4))
    report.merge(logs, T(2025, 10, 1, 8))
    assert rows_of(report.read()) == rows_of(traffic.hourly_requests(logs))


def test_files_hours_out_of_order_all_count(spark, scratch):
    landing = os.path.join(scratch, "in")
    for n, hour in enumerate((12, 15, 16, 13)):
        spark.createDataFrame([log_row(n, T(2025, 10, 1, hour))] * 2, REQUEST_LOGS).coalesce(1).write.mode("append").parquet(landing)
        got = streams.run_until_caught_up(streams.log_stream(spark, landing, 1), streams.TOTAL_REQUESTS, f"{scratch}/t", f"{scratch}/c")
        assert rows_of(got) == [(1, n + 1)]
    with pytest.raises(Exception, match="filled under checkpoint"):
        streams.run_until_caught_up(streams.log_stream(spark, landing), streams.TOTAL_REQUESTS, f"{scratch}/t", f"{scratch}/other")


def test_stop_between_table_and_checkpoint_commit(spark, scratch):
    """The first restart after a batch reached the table but not the checkpoint counts nothing twice."""
    landing, checkpoint = os.path.join(scratch, "in"), os.path.join(scratch, "c")
    for n in range(2):
        spark.createDataFrame([log_row(n, T(2025, 10, 1))], REQUEST_LOGS).coalesce(1).write.mode("append").parquet(landing)
        streams.run_until_caught_up(streams.log_stream(spark, landing), streams.TOTAL_REQUESTS, f"{scratch}/t", checkpoint)
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    again = streams.run_until_caught_up(streams.log_stream(spark, landing), streams.TOTAL_REQUESTS, f"{scratch}/t", checkpoint)
    assert rows_of(again) == [(1, 2)]
