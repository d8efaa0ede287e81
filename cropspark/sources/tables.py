"""Reading the warehouse and raw tables from a folder of Parquet tables.

Each table is ``<base_dir>/<name>.parquet``: a single file or a folder of part
files, as written by Spark. Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan of whichever query uses them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Star:
    """The star warehouse: one fact table and five dimensions."""

    fact: DataFrame
    crop: DataFrame
    region: DataFrame
    weather: DataFrame
    time: DataFrame
    soil: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Star":
        return cls(
            fact=read_table(spark, base_dir, "fact_crop_yield"),
            crop=read_table(spark, base_dir, "dim_crop"),
            region=read_table(spark, base_dir, "dim_region"),
            weather=read_table(spark, base_dir, "dim_weather"),
            time=read_table(spark, base_dir, "dim_time"),
            soil=read_table(spark, base_dir, "dim_soil"),
        )


STAR_KEYS = {
    "fact_crop_yield": "yield_id",
    "dim_crop": "crop_key",
    "dim_region": "region_key",
    "dim_weather": "weather_key",
    "dim_time": "time_key",
    "dim_soil": "soil_key",
}

FACT_FOREIGN_KEYS = {
    "crop_key": "dim_crop",
    "region_key": "dim_region",
    "weather_key": "dim_weather",
    "time_key": "dim_time",
    "soil_key": "dim_soil",
}
