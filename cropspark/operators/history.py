"""Point-in-time views of a table rebuilt from its change log.

The change log holds one row per key and change: ``change_id`` (increasing),
``changed_at``, ``op`` (I insert, U update, D delete) and the row's payload.
The state at a moment is, per key, the latest change at or before it, unless
that change is a delete. The latest change per key is taken with ``max_by``,
an aggregate that combines partially before the shuffle, so a key with a long
history costs one buffered row per task rather than a sorted window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = ["production_tons", "area_hectares", "yield_per_hectare"]


def latest_state(changes: DataFrame, keys: list[str], payload: list[str], keep: Column | None = None) -> DataFrame:
    """Per key, the payload of the change with the largest change_id among ``keep`` rows."""
    rows = changes if keep is None else changes.where(keep)
    cols = [*payload, "change_id", "changed_at", "op"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("change_id")).alias("last"))
    return latest.where(F.col("last.op") != F.lit("D")).select(*keys, *[F.col(f"last.{c}").alias(c) for c in cols[:-1]])


def state_as_of(changes: DataFrame, at: dt.datetime | str, keys: list[str] | None = None, payload: list[str] | None = None) -> DataFrame:
    """The table at moment ``at`` (inclusive)."""
    return latest_state(
        changes, keys or ["yield_id"], payload or PAYLOAD, F.col("changed_at") <= F.lit(at).cast("timestamp")
    )


def state_minutes_ago(
    changes: DataFrame,
    now: dt.datetime | str,
    minutes: int,
    keys: list[str] | None = None,
    payload: list[str] | None = None,
) -> DataFrame:
    """The table ``minutes`` before ``now``; a positive offset means the past."""
    at = F.lit(now).cast("timestamp") - F.make_dt_interval(mins=F.lit(int(minutes)))
    return latest_state(changes, keys or ["yield_id"], payload or PAYLOAD, F.col("changed_at") <= at)


def first_change_since(changes: DataFrame, since: dt.datetime | str) -> int | None:
    """The smallest change_id whose time is on or after ``since``."""
    row = changes.where(F.col("changed_at") >= F.lit(since).cast("timestamp")).agg(F.min("change_id")).first()
    return row[0]


def state_before_change(
    changes: DataFrame, change_id: int | None, keys: list[str] | None = None, payload: list[str] | None = None
) -> DataFrame:
    """The table just before change ``change_id`` was applied (all changes when None)."""
    keep = None if change_id is None else F.col("change_id") < F.lit(change_id)
    return latest_state(changes, keys or ["yield_id"], payload or PAYLOAD, keep)


def current_state(changes: DataFrame, keys: list[str] | None = None, payload: list[str] | None = None) -> DataFrame:
    return latest_state(changes, keys or ["yield_id"], payload or PAYLOAD)


def change_history(changes: DataFrame) -> DataFrame:
    """One row per change with its counts of inserts, updates and deletes."""
    return (
        changes.groupBy("change_id")
        .agg(
            F.min("changed_at").alias("changed_at"),
            F.count_if(F.col("op") == "I").alias("inserts"),
            F.count_if(F.col("op") == "U").alias("updates"),
            F.count_if(F.col("op") == "D").alias("deletes"),
            F.count(F.lit(1)).alias("total_rows"),
        )
        .orderBy("change_id")
    )
