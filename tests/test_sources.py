"""Schema-checked readers: required columns and types are checked before any
row is read, extra columns are dropped, safe widenings are accepted."""

import os

import pytest

from apilens.sources import tables
from apilens.sources.schemas import REQUEST_LOGS, TASKS
from helpers import data_dir, duck


def test_scans_keep_every_row_and_declared_columns(spark):
    folder = data_dir("sf0.01")
    t = tables.Tables(spark, folder)
    logs = t.request_logs()
    assert logs.schema == REQUEST_LOGS
    assert logs.count() == duck(folder).execute("SELECT count(*) FROM request_logs").fetchone()[0]
    assert t.tasks().schema == TASKS
    assert t.sessions().columns == ["session_id", "website_id", "created_at", "country", "city"]
    assert t.buckets().columns == ["bucket_id"]
    assert t.geo_data().columns == ["city", "country_code", "region", "latitude", "longitude"]


def test_missing_column_fails(spark, scratch):
    path = os.path.join(scratch, "logs")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "request_logs.parquet")).drop("status").write.parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="missing column status"):
        tables.scan_request_logs(spark, path)


def test_incompatible_type_fails(spark, scratch):
    path = os.path.join(scratch, "tasks")
    df = spark.read.parquet(os.path.join(data_dir("sf0.001"), "tasks.parquet"))
    df.withColumn("requests", df["requests"].cast("string")).write.parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="requests is string"):
        tables.scan_tasks(spark, path)


def test_zoned_timestamp_is_not_accepted(spark, scratch):
    path = os.path.join(scratch, "sessions")
    df = spark.read.parquet(os.path.join(data_dir("sf0.001"), "sessions.parquet"))
    df.withColumn("created_at", df["created_at"].cast("timestamp")).write.parquet(path)
    with pytest.raises(tables.SchemaMismatch, match="created_at"):
        tables.scan_sessions(spark, path)


def test_narrow_integers_widen(spark, scratch):
    path = os.path.join(scratch, "buckets")
    spark.createDataFrame([(1, "x"), (2, None)], "bucket_id int, client string").write.parquet(path)
    df = tables.scan_buckets(spark, path)
    assert df.schema["bucket_id"].dataType.simpleString() == "bigint"
    assert sorted(r.bucket_id for r in df.collect()) == [1, 2]
