"""Datasets that are replaced as a whole, at one location that any session can read.

Every version is a folder of its own, and counts from the moment Spark has marked its write
as complete. Readers take the newest complete version, so they see the old or the new rows
and never a mix or a part. Older versions stay for readers that have begun with them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def complete_versions(spark: SparkSession, location: str) -> list[str]:
    """Names of the complete versions, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marks = files.globStatus(path(f"{location}/v*/_SUCCESS")) or []
    return sorted(mark.getPath().getParent().getName() for mark in marks)


def publish_version(rows: DataFrame, location: str) -> str:
    """Write ``rows`` as the newest version; returns its folder."""
    earlier = complete_versions(rows.sparkSession, location)
    # Later than every version there is, also where clocks differ.
    number = max(time.time_ns() // 1_000_000, int(earlier[-1][1:].split("-")[0]) + 1 if earlier else 0)
    folder = f"{location}/v{number:015d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(folder)
    return folder


def latest_version(spark: SparkSession, location: str) -> DataFrame:
    """The rows of the newest complete version."""
    versions = complete_versions(spark, location)
    if not versions:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return spark.read.parquet(f"{location}/{versions[-1]}")
