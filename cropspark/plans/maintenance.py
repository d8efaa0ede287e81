"""Keeping stored tables right: merging change logs, repairing the star, curating observations.

Each job writes a new version of its tables and sets aside what it leaves out, so every
input row can be accounted for. Running a job on its own output changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.operators.history import PAYLOAD
from cropspark.plans.warehouse import one_row_per_key, star_tables
from cropspark.session import work_dir
from cropspark.sources.tables import FACT_FOREIGN_KEYS, STAR_KEYS, Star, read_table

# --- merging a change log into the fact ---------------------------------------


def merge_changes(fact: DataFrame, changes: DataFrame, key: str = "yield_id", payload: list[str] = PAYLOAD) -> DataFrame:
    """``fact`` after all logged changes: only the latest change of each key counts.

    Rows that repeat a key are all updated or deleted alike. A key that only the log holds
    becomes a new row with nulls in the columns that the log lacks. The log is reduced to one
    row a key first. Each task looks its facts up in a hash table of its share of these rows,
    so no task sorts facts or holds the whole log.
    """
    latest = changes.groupBy(key).agg(F.max_by(F.struct("op", *payload), "change_id").alias("_change"))
    merged = fact.join(latest.hint("shuffle_hash"), key, "full").where("_change is null or _change.op <> 'D'")
    changed = F.col("_change").isNotNull()
    updated = {c: F.when(changed, F.col(f"_change.{c}")).otherwise(F.col(c)).alias(c) for c in payload}
    updated[key] = F.col(key).cast(dict(fact.dtypes)[key]).alias(key)
    return merged.select(*[updated.get(c, F.col(c)) for c in fact.columns])


def run_merge_yield_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table brought up to date with the logged inserts, updates and deletes."""
    out = work_dir(spark, "merged_facts")
    merge_changes(read_table(spark, base_dir, "fact_crop_yield"), read_table(spark, base_dir, "yield_changes")).write.parquet(out)
    return spark.read.parquet(out)


MERGE_YIELD_CHANGES_SQL = """
WITH latest AS (
  SELECT * FROM yield_changes QUALIFY ROW_NUMBER() OVER (PARTITION BY yield_id ORDER BY change_id DESC) = 1)
SELECT COALESCE(f.yield_id, c.yield_id) AS yield_id, f.crop_key, f.region_key, f.weather_key, f.time_key, f.soil_key,
       CASE WHEN c.op IS NULL THEN f.production_tons ELSE c.production_tons END AS production_tons,
       CASE WHEN c.op IS NULL THEN f.area_hectares ELSE c.area_hectares END AS area_hectares,
       CASE WHEN c.op IS NULL THEN f.yield_per_hectare ELSE c.yield_per_hectare END AS yield_per_hectare,
       f.n_content, f.p_content, f.k_content, f.ph_level, f.rainfall_mm, f.temperature_celsius,
       timezone('UTC', f.created_at) AS created_at
FROM fact_crop_yield f FULL JOIN latest c ON f.yield_id = c.yield_id
WHERE c.op IS DISTINCT FROM 'D'
"""


# --- repairing the star warehouse ----------------------------------------------


@dataclass
class RepairedStar:
    """One version of every fact and dimension row, and what was set aside."""

    fact: DataFrame
    dimensions: dict[str, DataFrame]
    #: Valid rows that a later or larger version replaces, with the number of copies.
    superseded: DataFrame
    #: Invalid rows with the reasons for it.
    quarantine: DataFrame


def fact_faults(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``fact`` with ``_reasons``: keys without a dimension row and negative measures."""
    reasons: list[Column] = []
    for key, dim in FACT_FOREIGN_KEYS.items():
        known = dimensions[dim].select(F.col(STAR_KEYS[dim]).alias(f"_{key}")).distinct()
        fact = fact.join(known, F.col(key) == F.col(f"_{key}"), "left")
        reasons.append(F.when(F.col(key).isNotNull() & F.col(f"_{key}").isNull(), F.lit(f"{key} has no row in {dim}")))
    for measure in ("production_tons", "area_hectares"):
        reasons.append(F.when(F.col(measure) < 0, F.lit(f"{measure} is negative")))
    return fact.withColumn("_reasons", F.array_compact(F.array(*reasons))).drop(*[f"_{key}" for key in FACT_FOREIGN_KEYS])


def repair_star(spark: SparkSession, star: Star, root: str) -> RepairedStar:
    """Write the star with one valid version of every harvest and one row for each dimension key.

    Of a harvest's valid rows the last one created stays; among those, the row with the
    larger value in the first column that differs. Equal rows are counted before they are
    compared, so a harvest that was loaded a million times costs each task one row.
    """
    tables = star_tables(star)
    dimensions = {name: one_row_per_key(dim, STAR_KEYS[name]) for name, dim in tables.items() if name in FACT_FOREIGN_KEYS.values()}
    for name, dim in dimensions.items():
        dim.write.parquet(f"{root}/{name}")
    dimensions = {name: spark.read.parquet(f"{root}/{name}") for name in dimensions}

    columns = star.fact.columns
    checked = fact_faults(star.fact, dimensions).groupBy(*columns, "_reasons").agg(F.count("*").alias("copies"))
    checked.write.parquet(f"{root}/versions")
    checked = spark.read.parquet(f"{root}/versions")
    checked.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons").write.parquet(f"{root}/quarantine")

    valid = checked.where(F.size("_reasons") == 0).drop("_reasons")
    version = F.struct(F.col("created_at").alias("_loaded"), *columns)
    kept = valid.groupBy("yield_id").agg(F.max(version).alias("_kept"))
    kept.select(*[f"_kept.{c}" for c in columns]).write.parquet(f"{root}/fact_crop_yield")
    stored = spark.read.parquet(f"{root}/fact_crop_yield")
    stays = stored.select(F.col("yield_id").alias("_id"), version.alias("_kept"))
    left = F.col("copies") - version.eqNullSafe(F.col("_kept")).cast("long")
    superseded = valid.join(stays, F.col("yield_id") == F.col("_id")).withColumn("copies", left).where("copies > 0")
    superseded.drop("_id", "_kept").write.parquet(f"{root}/superseded")
    return RepairedStar(stored, dimensions, spark.read.parquet(f"{root}/superseded"), spark.read.parquet(f"{root}/quarantine"))


def run_repair_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired fact table; dimensions, superseded and invalid rows lie beside it."""
    return repair_star(spark, Star.load(spark, base_dir), work_dir(spark, "repaired_star")).fact


REPAIR_WAREHOUSE_SQL = """
SELECT yield_id, crop_key, region_key, weather_key, time_key, soil_key, production_tons, area_hectares,
       yield_per_hectare, n_content, p_content, k_content, ph_level, rainfall_mm, temperature_celsius,
       timezone('UTC', created_at) AS created_at
FROM fact_crop_yield f
WHERE (crop_key IS NULL OR crop_key IN (SELECT crop_key FROM dim_crop))
  AND (region_key IS NULL OR region_key IN (SELECT region_key FROM dim_region))
  AND (weather_key IS NULL OR weather_key IN (SELECT weather_key FROM dim_weather))
  AND (time_key IS NULL OR time_key IN (SELECT time_key FROM dim_time))
  AND (soil_key IS NULL OR soil_key IN (SELECT soil_key FROM dim_soil))
  AND COALESCE(production_tons, 0) >= 0 AND COALESCE(area_hectares, 0) >= 0
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY yield_id
  ORDER BY f.created_at DESC NULLS LAST, crop_key DESC NULLS LAST, region_key DESC NULLS LAST,
           weather_key DESC NULLS LAST, time_key DESC NULLS LAST, soil_key DESC NULLS LAST,
           production_tons DESC NULLS LAST, area_hectares DESC NULLS LAST, yield_per_hectare DESC NULLS LAST,
           n_content DESC NULLS LAST, p_content DESC NULLS LAST, k_content DESC NULLS LAST,
           ph_level DESC NULLS LAST, rainfall_mm DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1
"""


# --- curating observation documents ----------------------------------------------

CATEGORY_FIELDS = ("State_Name", "Crop_Type", "Crop")
SIGNED_FIELDS = ("Production_in_tons", "Area_in_hectares")


def curate(observations: DataFrame, key: str = "_id") -> tuple[DataFrame, DataFrame]:
    """Clean documents, each kept once, and the quarantine of those with negative measures.

    Category text is trimmed (blanks only) and lower-cased, and NaN becomes null. Documents
    that then agree in all columns but the key are one document; the smallest key stays.
    """
    clean = observations.withColumns({c: F.lower(F.trim(c)) for c in CATEGORY_FIELDS})
    numbers = [c for c, kind in clean.dtypes if kind in ("double", "float")]
    clean = clean.withColumns({c: F.nanvl(c, F.lit(None)) for c in numbers})
    negative = F.coalesce(F.least(*SIGNED_FIELDS) < 0, F.lit(False))
    others = [c for c in clean.columns if c != key]
    curated = clean.where(~negative).groupBy(*others).agg(F.min(key).alias(key)).select(*clean.columns)
    return curated, clean.where(negative)


def run_curate_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated observations, read back; the quarantine lies beside them."""
    root = work_dir(spark, "curated_observations")
    curated, quarantine = curate(read_table(spark, base_dir, "crop_observations"))
    quarantine.write.parquet(f"{root}/quarantine")
    curated.write.parquet(f"{root}/observations")
    return spark.read.parquet(f"{root}/observations")


CURATE_OBSERVATIONS_SQL = """
WITH c AS (
  SELECT _id, lower(trim(State_Name, ' ')) AS State_Name, District_Name, lower(trim(Crop_Type, ' ')) AS Crop_Type,
         lower(trim(Crop, ' ')) AS Crop,
         CASE WHEN NOT isnan(N) THEN N END AS N, CASE WHEN NOT isnan(P) THEN P END AS P,
         CASE WHEN NOT isnan(K) THEN K END AS K, CASE WHEN NOT isnan(pH) THEN pH END AS pH,
         CASE WHEN NOT isnan(rainfall) THEN rainfall END AS rainfall,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
         CASE WHEN NOT isnan(Area_in_hectares) THEN Area_in_hectares END AS Area_in_hectares,
         CASE WHEN NOT isnan(Production_in_tons) THEN Production_in_tons END AS Production_in_tons,
         Crop_Year, source, notes, timezone('UTC', recorded_at) AS recorded_at
  FROM crop_observations)
SELECT MIN(_id) AS _id, * EXCLUDE (_id) FROM c
WHERE COALESCE(Production_in_tons, 0) >= 0 AND COALESCE(Area_in_hectares, 0) >= 0
GROUP BY ALL
"""
