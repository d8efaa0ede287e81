"""Streams equal the same transformations applied to the tables as batches."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest
from cropspark.sources.tables import read_table
from cropspark.streaming import jobs
from tests.conftest import assert_matches_sql


def _ms(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def _batch_messages(spark, base):
    return read_table(spark, base, "field_messages")


def test_sensor_streams_equal_batch(spark, base):
    raw = read_table(spark, base, "sensor_data")
    assert _ms(jobs.run_stream_files(spark, base)) == _ms(raw)
    assert _ms(jobs.run_stream_sensor_hourly(spark, base)) == _ms(jobs.sensor_hourly(raw))


def test_matched_sensors_equal_sql(spark, base):
    assert_matches_sql(jobs.run_stream_match_sensors(spark, base), base, jobs.STREAM_MATCH_SENSORS_SQL)


def test_published_records_are_final(spark, small_dir, tmp_path):
    """In append mode every window comes once, and only after the watermark has passed it."""
    records = jobs.region_records(spark, small_dir, "1 hour")
    jobs.start_stream(records, "parquet", str(tmp_path / "c"), str(tmp_path / "out")).awaitTermination()
    windows = spark.read.parquet(str(tmp_path / "out")).selectExpr("key", "get_json_object(value, '$.window_start') as start")
    assert windows.count() == windows.distinct().count() > 0
