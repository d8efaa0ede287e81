"""Time expressions that give the same answer whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_iso(ts: Column, spark: SparkSession) -> Column:
    """An instant as ISO-8601 UTC text, e.g. 2026-01-01T01:00:00Z."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss'Z'")
