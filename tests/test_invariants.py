"""Laws that tie the reports together, and independence from partitioning."""

import pytest
from pyspark.sql import functions as F

from apilens.operators import jobs, traffic
from apilens.sources.tables import Tables
from helpers import data_dir, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logs(spark, request):
    return Tables(spark, data_dir(request.param)).request_logs().cache()


def _sum(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_hourly_requests_sum_to_total(logs):
    assert _sum(traffic.hourly_requests(logs), "requests") == traffic.total_requests(logs).first().total


def test_breakdowns_sum_to_metered_count(logs):
    metered = traffic.unique_requests(logs, "ratelimit_limit").where("ratelimit_limit >= 0").count()
    assert _sum(traffic.requests_by_api_version(logs), "total") == metered
    assert _sum(traffic.requests_by_method(logs), "total") == metered
    hours = traffic.hour_of_day_requests(logs)
    if hours.count() < 24 or hours.where("hour_of_day IS NULL").count():
        assert _sum(hours, "total") == metered


def test_daily_status_sums_match_breakdown(logs):
    overall = traffic.status_breakdown(logs).first().asDict()
    daily = traffic.daily_status_breakdown(logs)
    for code in (200, 302, 400, 404, 405, 429, 500, 503):
        assert _sum(traffic.daily_status(logs, code), "total") == overall[f"status_{code}"]
        assert _sum(daily, f"status_{code}") == overall[f"status_{code}"]
        nonzero = daily.where(F.col(f"status_{code}") > 0).select("day", f"status_{code}")
        assert rows_of(nonzero) == rows_of(traffic.daily_status(logs, code))


def test_single_reports_match_breakdown(logs):
    overall = traffic.status_breakdown(logs).first()
    assert traffic.status_200(logs).first().total == overall.status_200
    assert traffic.status_404(logs).first().total == overall.status_404
    assert traffic.status_500(logs).first().total == overall.status_500
    assert traffic.status_503(logs).first().total == overall.status_503


def test_summary_rows_are_the_three_reports(spark):
    tasks = Tables(spark, data_dir("sf0.01")).tasks()
    summary = jobs.daily_task_summary(tasks)
    joined = (
        jobs.daily_task_count(tasks)
        .join(jobs.daily_task_requests(tasks), "date")
        .join(jobs.daily_task_deltas(tasks), "date")
    )
    assert rows_of(summary) == rows_of(joined.select(*summary.columns))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, logs, parts):
    shuffled = logs.repartition(parts)
    for report in (
        traffic.hourly_traffic_summary,
        traffic.top_params,
        traffic.daily_status_breakdown,
        traffic.status_breakdown,
    ):
        assert rows_of(report(shuffled)) == rows_of(report(logs))
