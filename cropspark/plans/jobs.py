"""Configured batch jobs: read, transform, write.

``batch_job`` applies a list of relational steps; ``etl_job`` applies named
cleaning steps, each fitted on the previous step's output. Both are one lazy
plan from the read to the single write; cleaning steps only bring small
statistics to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.operators import cleaning, relational
from cropspark.session import checkpoint_root, work_dir
from cropspark.sources import files, jdbc
from cropspark.sources.files import OBSERVATION_SCHEMA
from cropspark.plans.layout import FACT_SQL
from cropspark.sources.tables import read_table, table_path

STORAGE_LEVELS = {
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "DISK_ONLY": StorageLevel.DISK_ONLY,
    "MEMORY_AND_DISK_DESER": StorageLevel.MEMORY_AND_DISK_DESER,
}


def load(spark: SparkSession, source: Mapping[str, Any]) -> DataFrame:
    """Read a source described as ``{"kind": "file"|"database", ...}``."""
    kind = source.get("kind", "file")
    if kind == "file":
        return files.read_files(spark, source["path"], source.get("format", "parquet"), source.get("schema"), source.get("options"))
    if kind == "database":
        return jdbc.read_jdbc(
            spark,
            source["url"],
            source["table"],
            source.get("partition_column"),
            source.get("num_partitions", 8),
            source.get("bounds"),
            source.get("options"),
        )
    raise ValueError(f"unknown source kind {kind!r}")


def save(df: DataFrame, destination: Mapping[str, Any]) -> None:
    """Write to a destination described like a source, with an explicit save mode."""
    kind = destination.get("kind", "file")
    mode = destination.get("mode", "errorifexists")
    if kind == "file":
        files.write_files(df, destination["path"], destination.get("format", "parquet"), mode, destination.get("partition_by"), destination.get("options"))
    elif kind == "database":
        jdbc.write_jdbc(df, destination["url"], destination["table"], mode, destination.get("options"))
    else:
        raise ValueError(f"unknown destination kind {kind!r}")


def apply_step(spark: SparkSession, df: DataFrame, step: Mapping[str, Any]) -> DataFrame:
    """One relational step: select, filter, with_column, group_by, join or cache."""
    kind = step["type"]
    if kind == "select":
        return relational.select(df, step["columns"])
    if kind == "filter":
        return relational.filter_rows(df, step["condition"])
    if kind == "with_column":
        return relational.with_column(df, step["name"], step["expression"])
    if kind == "group_by":
        aggs = [F.expr(a) if isinstance(a, str) else a for a in step["aggregations"]]
        return relational.group_by(df, step["columns"], aggs)
    if kind == "join":
        other = step["dataframe"]
        if isinstance(other, Mapping):
            other = load(spark, other)
        return relational.join(df, other, step.get("on"), step.get("condition"), step.get("how", "inner"))
    if kind == "cache":
        level = step.get("level", "MEMORY_AND_DISK")
        if level not in STORAGE_LEVELS:
            raise ValueError(f"unknown storage level {level!r}")
        return df.persist(STORAGE_LEVELS[level])
    raise ValueError(f"unknown step type {kind!r}")


def batch_job(
    spark: SparkSession, source: Mapping[str, Any], steps: Sequence[Mapping[str, Any]], destination: Mapping[str, Any]
) -> DataFrame:
    """Read, apply the steps in order, write once; returns the written rows read back."""
    df = load(spark, source)
    for step in steps:
        df = apply_step(spark, df, step)
    save(df, destination)
    if destination.get("kind", "file") == "file":
        return files.read_files(spark, destination["path"], destination.get("format", "parquet"))
    return load(spark, {**destination, "kind": "database"})


def run_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production and mean yield per crop name and harvest year, from the fact table."""
    out = work_dir(spark, "batch_job")
    steps = [
        {"type": "select", "columns": ["crop_key", "time_key", "production_tons", "yield_per_hectare"]},
        {"type": "filter", "condition": "time_key IS NOT NULL"},
        {"type": "with_column", "name": "year", "expression": "CAST(time_key DIV 10000 AS INT)"},
        {
            "type": "join",
            "dataframe": {"kind": "file", "path": table_path(base_dir, "dim_crop")},
            "on": ["crop_key"],
            "how": "inner",
        },
        {
            "type": "group_by",
            "columns": ["crop_name", "year"],
            "aggregations": [
                "CAST(SUM(production_tons) AS DECIMAL(20,2)) AS production_tons_sum",
                "CAST(SUM(yield_per_hectare) AS DOUBLE) / COUNT(yield_per_hectare) AS yield_per_hectare_avg",
                "COUNT(*) AS records",
            ],
        },
    ]
    return batch_job(
        spark,
        {"kind": "file", "path": table_path(base_dir, "fact_crop_yield")},
        steps,
        {"kind": "file", "path": out, "format": "parquet", "mode": "overwrite", "partition_by": ["year"]},
    )


BATCH_JOB_SQL = """
SELECT c.crop_name,
       CAST(SUM(f.production_tons) AS DECIMAL(20,2)) AS production_tons_sum,
       CAST(SUM(f.yield_per_hectare) AS DOUBLE) / COUNT(f.yield_per_hectare) AS yield_per_hectare_avg,
       CAST(COUNT(*) AS BIGINT) AS records,
       CAST(f.time_key // 10000 AS INTEGER) AS year
FROM fact_crop_yield f JOIN dim_crop c ON f.crop_key = c.crop_key
WHERE f.time_key IS NOT NULL
GROUP BY c.crop_name, CAST(f.time_key // 10000 AS INTEGER)
"""


# --- named cleaning steps --------------------------------------------------

ETL_STEPS = ("clean_missing", "normalize", "feature_engineering", "encode_categorical", "outlier_detection")


def etl_transform(
    df: DataFrame,
    steps: Sequence[str],
    exclude: tuple[str, ...] = (),
    production: str = "production",
    area: str = "area",
    temperature: str = "temperature",
    rainfall: str = "rainfall",
    materialize: bool = True,
) -> DataFrame:
    """Apply named cleaning steps in the given order, each fitted on the previous output.

    Band columns added by feature engineering are categorical: later text
    imputation and label encoding leave them alone. ``exclude`` names columns
    (such as keys and load times) that no step touches. With ``materialize``
    each step's output is checkpointed to the shared checkpoint folder, so the
    next step's statistics read it once instead of recomputing every earlier
    step, and a lost executor recomputes at most one step.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
    bands: set[str] = set()
    for i, name in enumerate(steps):
        if materialize and i > 0:
            df = df.checkpoint(eager=True)
        skip = tuple(exclude) + tuple(bands)
        if name == "clean_missing":
            df = cleaning.impute_median_mode(df, cleaning.numeric_columns(df, skip), cleaning.text_columns(df, skip))
        elif name == "normalize":
            df = cleaning.minmax_scale(df, cleaning.numeric_columns(df, skip))
        elif name == "feature_engineering":
            df = cleaning.derive_features(df, production, area, temperature, rainfall)
            bands |= {"temp_category", "rainfall_category"} & set(df.columns)
        elif name == "encode_categorical":
            df = cleaning.label_encode(df, cleaning.text_columns(df, skip))
        elif name == "outlier_detection":
            df = cleaning.clip_outliers(df, cleaning.numeric_columns(df, skip))
        else:
            raise ValueError(f"unknown cleaning step {name!r}; expected one of {ETL_STEPS}")
    return df


def etl_job(
    spark: SparkSession,
    source: Mapping[str, Any],
    destination: Mapping[str, Any],
    steps: Sequence[str],
    **columns: Any,
) -> DataFrame:
    df = etl_transform(load(spark, source), steps, **columns)
    save(df, destination)
    return files.read_files(spark, destination["path"], destination.get("format", "parquet"))


def run_etl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impute, derive features, encode and clip the observation export, then write it."""
    return etl_job(
        spark,
        {"kind": "file", "path": table_path(base_dir, "crop_observations")},
        {"kind": "file", "path": work_dir(spark, "etl_job"), "format": "parquet", "mode": "overwrite"},
        ["clean_missing", "feature_engineering", "encode_categorical", "outlier_detection"],
        exclude=("_id", "recorded_at"),
        production="Production_in_tons",
        area="Area_in_hectares",
    )


# --- staging and exports ---------------------------------------------------

def run_ingest_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.ingest_documents(
        spark, table_path(base_dir, "crop_observations"), OBSERVATION_SCHEMA, work_dir(spark, "observations")
    )


INGEST_OBSERVATIONS_SQL = """
SELECT State_Name, District_Name, Crop_Type, Crop, N, P, K, pH, rainfall, temperature,
       Area_in_hectares, Production_in_tons, Crop_Year, source, notes,
       timezone('UTC', recorded_at) AS recorded_at
FROM crop_observations
"""


def run_export_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = read_table(spark, base_dir, "fact_crop_yield")
    return files.export_json_lines(spark, fact, work_dir(spark, "fact_json"), "overwrite")


EXPORT_JSON_LINES_SQL = FACT_SQL
