"""Physical plans: filters reach the Parquet scan, scans read only the
columns a report needs, and no report runs Python code."""

import pytest

from apilens.operators import geo
from apilens.plans import geo_jobs, reports
from apilens.sources.tables import Tables
from helpers import data_dir

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df):
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_metered_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(reports.status_404(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(ratelimit_limit,0)" in plan, plan
    assert "EqualTo(status,404)" in plan, plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(reports.hourly_requests(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<log_id:bigint,created_at:timestamp_ntz>" in plan, plan


def test_top_params_estimate_neither_sorts_nor_joins_the_log(spark):
    # Either would hold each request's whole params text in the memory of a task.
    plan = plan_of(reports.approx_top_params(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1, plan
    assert "Join" not in plan and "Sort " not in plan, plan


def test_session_filters_are_pushed(spark):
    plan = plan_of(geo_jobs.candidate_cities(spark, data_dir("sf0.001")))
    assert "EqualTo(country,FR)" in plan and "IsNotNull(city)" in plan
    assert "ReadSchema: struct<website_id:string,country:string,city:string>" in plan


def test_only_the_resolver_runs_python(spark):
    t = Tables(spark, data_dir("sf0.001"))
    missing = geo.missing_cities(geo.candidate_cities(t.sessions(), t.websites()), t.geo_data())
    assert "MapInPandas" in plan_of(geo.geocode_with(missing, lambda city: None))
    assert "MapInPandas" not in plan_of(geo.geocode_from_replies(missing, t.geocode_replies()))
