"""Shared fixtures: one local Spark session, the test tables and a SQL oracle."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from cropspark.session import build_session

TABLES = [
    "fact_crop_yield",
    "dim_crop",
    "dim_region",
    "dim_weather",
    "dim_time",
    "dim_soil",
    "crop_observations",
    "sensor_data",
    "field_messages",
    "app_users",
    "access_requests",
    "yield_changes",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return odd


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        master="local[4]",
        app_name="cropspark-tests",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "4g", "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="cropspark-wh-")},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cropspark-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(spark_df, base_dir: str, sql: str):
    """Spark result equals the SQL result as a multiset of rows, columns by name."""
    con = duck(base_dir)
    rel = con.sql(sql)
    want_cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = spark_df.collect()
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows_multiset(got), rows_multiset(want)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
