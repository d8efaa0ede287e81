"""Data quality checks that return small DataFrames.

Each check is a single aggregate over the table (counts of nulls, negatives or
distinct values), so it costs one scan and a one-row shuffle regardless of size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_cells(cols: list[str]) -> Column:
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + F.when(F.col(c).isNull(), 1).otherwise(0)
    return total


def _completeness(total_cells: Column, missing: Column) -> Column:
    return F.bround(
        F.lit(100.0) * (F.lit(1.0) - F.try_divide(missing.cast("double"), total_cells.cast("double"))), 2
    )


def completeness(df: DataFrame) -> DataFrame:
    """total_cells, missing_cells and completeness_percent (2 decimals, half even)."""
    ncols = len(df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(_null_cells(df.columns)).alias("missing"))
    total = (F.col("rows") * F.lit(ncols)).cast("long")
    missing = F.coalesce(F.col("missing"), F.lit(0)).cast("long")
    return agg.select(
        total.alias("total_cells"),
        missing.alias("missing_cells"),
        _completeness(total, missing).alias("completeness_percent"),
    )


def _negatives(df: DataFrame, c: str) -> Column:
    if c not in df.columns:
        return F.lit(0).cast("long")
    return F.count_if(F.col(c) < 0).cast("long")


def validity(df: DataFrame, production: str = "production", area: str = "area") -> DataFrame:
    """Counts of negative production and negative area; valid when both are 0."""
    agg = df.agg(_negatives(df, production).alias("negative_production"), _negatives(df, area).alias("negative_area"))
    return agg.select(
        "negative_production",
        "negative_area",
        ((F.col("negative_production") == 0) & (F.col("negative_area") == 0)).alias("is_valid"),
    )


def uniqueness(df: DataFrame, column: str) -> DataFrame:
    """total, unique non-null values, duplicate_count and uniqueness_percent of a column.

    Spark plans the distinct count as a grouping on the column (partially
    aggregated and shuffled by value), not as one task's set.
    """
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    both = df.agg(F.count(F.lit(1)).alias("total"), F.count_distinct(column).alias("unique"))
    return both.select(
        "total",
        "unique",
        (F.col("total") - F.col("unique")).alias("duplicate_count"),
        F.bround(F.try_divide(F.col("unique") * F.lit(100.0), F.col("total").cast("double")), 2).alias(
            "uniqueness_percent"
        ),
    )


def quality_report(df: DataFrame, production: str = "production", area: str = "area") -> DataFrame:
    """One-row report: size, column names, completeness and validity, in one aggregate."""
    ncols = len(df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(_null_cells(df.columns)).alias("missing"),
        _negatives(df, production).alias("negative_production"),
        _negatives(df, area).alias("negative_area"),
    )
    total = (F.col("row_count") * F.lit(ncols)).cast("long")
    missing = F.coalesce(F.col("missing"), F.lit(0)).cast("long")
    return agg.select(
        "row_count",
        F.lit(ncols).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("columns"),
        total.alias("total_cells"),
        missing.alias("missing_cells"),
        _completeness(total, missing).alias("completeness_percent"),
        "negative_production",
        "negative_area",
        ((F.col("negative_production") == 0) & (F.col("negative_area") == 0)).alias("is_valid"),
    )


@dataclass
class Policy:
    """A governance policy: required columns and per-column null tolerances in percent."""

    name: str
    description: str = ""
    required_columns: list[str] = field(default_factory=list)
    null_tolerance: dict[str, float] = field(default_factory=dict)


POLICY_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("policy_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("null_percent", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def policy_validation(spark: SparkSession, df: DataFrame, policies: dict[str, Policy], name: str) -> DataFrame:
    """One result row per check of ``df`` against the named policy.

    Required columns are a schema check. Null tolerances are one aggregate over
    the table, unpivoted to a row per column. An unknown policy gives one failed
    ``policy`` row.
    """
    policy = policies.get(name)
    if policy is None:
        return spark.createDataFrame([(name, "policy", None, None, False)], POLICY_RESULT_SCHEMA)
    required = spark.createDataFrame(
        [(name, "required_columns", c, None, c in df.columns) for c in policy.required_columns],
        POLICY_RESULT_SCHEMA,
    )
    present = [(c, t) for c, t in policy.null_tolerance.items() if c in df.columns]
    if not present:
        return required
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, (c, _) in enumerate(present)],
    )
    checks = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.try_divide(F.col(f"_n{i}") * F.lit(100.0), F.col("_rows").cast("double")).alias(
                            "null_percent"
                        ),
                        F.lit(float(t)).alias("tolerance"),
                    )
                    for i, (c, t) in enumerate(present)
                ]
            )
        ).alias("chk")
    ).select(
        F.lit(name).alias("policy_name"),
        F.lit("null_tolerance").alias("rule"),
        "chk.column_name",
        "chk.null_percent",
        F.coalesce(~(F.col("chk.null_percent") > F.col("chk.tolerance")), F.lit(True)).alias("passed"),
    )
    return required.unionByName(checks)
