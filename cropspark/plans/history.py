"""Point-in-time queries over the yield table's change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cropspark.operators import history
from cropspark.session import work_dir
from cropspark.sources.tables import read_table

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 9, 1, tzinfo=UTC)
NOW = dt.datetime(2026, 1, 1, tzinfo=UTC)
OFFSET_MINUTES = 43200
BEFORE = dt.datetime(2025, 9, 1, tzinfo=UTC)


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "yield_changes")


def run_as_of_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yield table as it stood at the start of September 2025."""
    return history.state_as_of(changes(spark, base_dir), AS_OF)


def _state_sql(where: str) -> str:
    return f"""
WITH k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY yield_id ORDER BY change_id DESC) AS rn
  FROM yield_changes WHERE {where})
SELECT yield_id, production_tons, area_hectares, yield_per_hectare, change_id,
       timezone('UTC', changed_at) AS changed_at
FROM k WHERE rn = 1 AND op <> 'D'
"""


AS_OF_TIMESTAMP_SQL = _state_sql("changed_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00'")


def run_as_of_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yield table thirty days (43,200 minutes) before the start of 2026."""
    return history.state_minutes_ago(changes(spark, base_dir), NOW, OFFSET_MINUTES)


AS_OF_OFFSET_SQL = _state_sql(
    "changed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 43200 MINUTE"
)


def run_before_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yield table just before the first change made on or after September 2025."""
    log = changes(spark, base_dir)
    return history.state_before_change(log, history.first_change_since(log, BEFORE))


BEFORE_CHANGE_SQL = _state_sql(
    "change_id < COALESCE((SELECT MIN(change_id) FROM yield_changes "
    "WHERE changed_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00'), 9223372036854775807)"
)


def snapshot_copy(spark: SparkSession, log: DataFrame, name: str, path: str) -> DataFrame:
    """Save the current state as an independent catalog table, replacing an older copy."""
    state = history.current_state(log).select("yield_id", *history.PAYLOAD)
    state.write.mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


def run_snapshot_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the current yield table as the catalog table ``yield_snapshot``."""
    return snapshot_copy(spark, changes(spark, base_dir), "yield_snapshot", work_dir(spark, "yield_snapshot"))


SNAPSHOT_COPY_SQL = """
WITH k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY yield_id ORDER BY change_id DESC) AS rn
  FROM yield_changes)
SELECT yield_id, production_tons, area_hectares, yield_per_hectare
FROM k WHERE rn = 1 AND op <> 'D'
"""


def run_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, updates and deletes of every change to the yield table."""
    return history.change_history(changes(spark, base_dir))


CHANGE_HISTORY_SQL = """
SELECT change_id, timezone('UTC', MIN(changed_at)) AS changed_at,
       CAST(COUNT(*) FILTER (WHERE op = 'I') AS BIGINT) AS inserts,
       CAST(COUNT(*) FILTER (WHERE op = 'U') AS BIGINT) AS updates,
       CAST(COUNT(*) FILTER (WHERE op = 'D') AS BIGINT) AS deletes,
       CAST(COUNT(*) AS BIGINT) AS total_rows
FROM yield_changes GROUP BY change_id
"""
