"""Physical layouts of the fact table that let readers skip data.

Each job writes a new copy and reads it back: partitioned by year or by a list
column (readers' filters prune whole folders), hashed into buckets (joins and
aggregations on the key need no shuffle), range-clustered (Parquet min/max
statistics skip files), narrow sorted projections for frequent access paths,
and Bloom filters for point lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.session import work_dir
from cropspark.sources.tables import read_table


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fact_crop_yield")


def _restore(df: DataFrame, like: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Columns back in the original order and types (partition values read back as inferred types)."""
    types = dict(like.dtypes)
    cols = [F.col(c).cast(types[c]).alias(c) for c in like.columns]
    return df.select(*cols, *extra)


def with_harvest_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("year", F.expr("CAST(time_key DIV 10000 AS INT)"))


def partition_by_year(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """One storage partition per harvest year (null its own); any year works."""
    dated = with_harvest_year(fact)
    # Rebalance by year: adaptive execution splits the busiest years over several
    # tasks and merges sparse ones, so one hot value does not make one huge task.
    dated.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    back = spark.read.parquet(path)
    return _restore(back, fact, [F.col("year").cast("int").alias("year")])


def run_partition_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fact table with one folder per harvest year and read it back."""
    return partition_by_year(spark, _fact(spark, base_dir), work_dir(spark, "fact_by_year"))


def partition_by_list(spark: SparkSession, fact: DataFrame, path: str, column: str = "region_key") -> DataFrame:
    """One storage partition per distinct value of ``column`` (null its own)."""
    fact.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)
    return _restore(spark.read.parquet(path), fact)


def run_partition_by_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fact table with one folder per region key and read it back."""
    return partition_by_list(spark, _fact(spark, base_dir), work_dir(spark, "fact_by_region"))


def bucket_by_hash(
    spark: SparkSession, fact: DataFrame, table: str, path: str, column: str = "yield_id", buckets: int = 64
) -> DataFrame:
    """Save as a catalog table hashed into ``buckets`` buckets by ``column``.

    Rows are dealt by bucket before they are written, so a bucket is about one file
    and not one for every writing task; adaptive execution splits large buckets over
    several tasks. Choose ``buckets`` so that one task can read a whole bucket.
    """
    bucket = F.pmod(F.hash(column), F.lit(buckets))
    (
        fact.withColumn("_bucket", bucket)
        .hint("rebalance", "_bucket")
        .drop("_bucket")
        .write.mode("overwrite")
        .bucketBy(buckets, column)
        .sortBy(column)
        .option("path", path)
        .format("parquet")
        .saveAsTable(table)
    )
    return spark.table(table)


def run_bucket_by_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the fact table as a catalog table in 64 buckets of yield_id."""
    return bucket_by_hash(spark, _fact(spark, base_dir), "fact_bucketed", work_dir(spark, "fact_bucketed"))


def cluster_table(
    spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str], files: int | None = None
) -> DataFrame:
    """Write a new copy whose files hold contiguous, non-overlapping ranges of ``keys``.

    Rows are range-partitioned on the keys (Spark samples the key distribution
    to pick balanced boundaries) and sorted within each file, so Parquet's
    per-file and per-row-group min/max statistics let filters on the keys skip
    most files.
    """
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc_nulls_first() for k in keys]
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_cluster_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the fact table clustered by crop and harvest date."""
    return cluster_table(spark, _fact(spark, base_dir), work_dir(spark, "fact_clustered"), ["crop_key", "time_key"])


# Access paths served by narrow sorted copies: (name, sort keys, included columns).
ACCESS_PATHS = {
    "region_time": (["region_key", "time_key"], ["yield_id", "production_tons", "yield_per_hectare"]),
    "crop_time": (["crop_key", "time_key"], ["yield_id", "production_tons", "yield_per_hectare"]),
    "weather_soil": (["weather_key", "soil_key"], ["yield_id", "yield_per_hectare"]),
    "crop_by_year": (["crop_key"], ["yield_id", "time_key", "production_tons"]),
    "production_by_year": (["production_tons"], ["yield_id", "crop_key", "region_key", "time_key"]),
    "state_district": (["state_name", "district"], ["yield_id", "region_key", "production_tons", "yield_per_hectare"]),
}
PER_YEAR = {"crop_by_year", "production_by_year"}
DESCENDING = {"production_by_year"}


def covering_projection(spark: SparkSession, fact: DataFrame, region: DataFrame, root: str) -> dict[str, str]:
    """Write the six narrow sorted copies under ``root``; returns their paths.

    Every copy has one row per fact row: facts without a region keep null state and
    district, and a region key that stands twice counts once (its smallest names).
    Files hold ranges of the sort keys that do not overlap, per year where the path
    is by year; ties are ordered by yield_id, so many rows of one key spread over files.
    """
    names = region.groupBy("region_key").agg(F.min(F.struct("state_name", "district")).alias("_names"))
    paths = {}
    for name, (keys, included) in ACCESS_PATHS.items():
        src = fact
        if name == "state_district":
            src = fact.join(names, "region_key", "left").select(fact["*"], "_names.*")
        cols = list(dict.fromkeys([*keys, *included]))
        desc = name in DESCENDING
        order = [F.col(k).desc_nulls_last() if desc else F.col(k).asc_nulls_first() for k in keys]
        order.append(F.col("yield_id").asc_nulls_first())
        path = f"{root}/{name}"
        if name in PER_YEAR:
            narrow = with_harvest_year(src).select(*cols, "year")
            (
                narrow.repartitionByRange("year", *order)
                .sortWithinPartitions("year", *order)
                .write.mode("overwrite")
                .partitionBy("year")
                .parquet(path)
            )
        else:
            narrow = src.select(*cols)
            narrow.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def run_covering_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the six narrow sorted copies; return the region and date one."""
    paths = covering_projection(
        spark, _fact(spark, base_dir), read_table(spark, base_dir, "dim_region"), work_dir(spark, "projections")
    )
    keys, included = ACCESS_PATHS["region_time"]
    return spark.read.parquet(paths["region_time"]).select(*keys, *included)


def lookup_layout(
    spark: SparkSession, df: DataFrame, path: str, column: str = "yield_id", expected_per_file: int = 1_000_000
) -> DataFrame:
    """Write a copy with a Parquet Bloom filter on ``column`` and files sorted by it.

    Sorting gives each file a narrow min/max range of the column; the Bloom
    filter answers "not here" for absent values inside that range, so a point
    lookup opens only files that can hold the value.
    """
    (
        df.repartitionByRange(F.col(column))
        .sortWithinPartitions(column)
        .write.mode("errorifexists")
        .option(f"parquet.bloom.filter.enabled#{column}", "true")
        .option(f"parquet.bloom.filter.expected.ndv#{column}", str(expected_per_file))
        .parquet(path)
    )
    return spark.read.parquet(path)


def run_lookup_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fact table sorted by yield_id with a Bloom filter on it."""
    return lookup_layout(spark, _fact(spark, base_dir), work_dir(spark, "fact_lookup"))


# Text statements compare naive UTC timestamps, as Spark returns them.
FACT_COLUMNS_SQL = """
yield_id, crop_key, region_key, weather_key, time_key, soil_key, production_tons, area_hectares,
yield_per_hectare, n_content, p_content, k_content, ph_level, rainfall_mm, temperature_celsius,
timezone('UTC', created_at) AS created_at"""
FACT_SQL = f"SELECT {FACT_COLUMNS_SQL} FROM fact_crop_yield"
FACT_WITH_YEAR_SQL = f"SELECT {FACT_COLUMNS_SQL}, CAST(time_key // 10000 AS INTEGER) AS year FROM fact_crop_yield"
REGION_TIME_PROJECTION_SQL = (
    "SELECT region_key, time_key, yield_id, production_tons, yield_per_hectare FROM fact_crop_yield"
)


def column_statistics(spark: SparkSession, fact: DataFrame, table: str, path: str) -> DataFrame:
    """Save the table, compute optimizer statistics and return them, one row per column.

    ``ANALYZE TABLE`` scans the table once and stores row count, size and, per
    column, minimum, maximum, null count and distinct count in the catalog,
    where the cost-based optimizer reads them to order joins.
    """
    fact.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(table)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    rows = []
    for c in fact.columns:
        desc = {r.info_name: r.info_value for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table} `{c}`").collect()}
        rows.append(
            (
                c,
                desc.get("data_type"),
                desc.get("min"),
                desc.get("max"),
                int(desc["num_nulls"]) if desc.get("num_nulls") not in (None, "NULL") else None,
                int(desc["distinct_count"]) if desc.get("distinct_count") not in (None, "NULL") else None,
            )
        )
    return spark.createDataFrame(
        rows, "column_name string, data_type string, min string, max string, num_nulls bigint, distinct_count bigint"
    )


def run_table_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Optimizer statistics of every fact column."""
    return column_statistics(spark, _fact(spark, base_dir), "fact_analyzed", work_dir(spark, "fact_analyzed"))
