"""Totals and profiles along the hierarchies of the normalized warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.plans.warehouse import build_normalized
from cropspark.session import work_dir
from cropspark.sources.tables import Star

REGION_LEVELS = {"state": "state_name", "district": "district"}
CROP_LEVELS = {"category": "crop_category", "sub_category": "growing_season"}


def _level(levels: dict[str, str]) -> F.Column:
    """The lowest of the levels that a total is not summed over."""
    (upper, upper_column), (lower, lower_column) = levels.items()
    return F.when(F.grouping(upper_column) == 1, "all").when(F.grouping(lower_column) == 1, upper).otherwise(lower)


def production_drilldown(tables: dict[str, DataFrame]) -> DataFrame:
    """Harvests, production and area at every pair of a region and a crop level.

    ``tables`` are those of the normalized warehouse. Facts are added up once, by district
    and sub-category; the other eight level pairs are sums of those rows. Harvests without a
    known region or crop are totalled under nulls, so no level loses any.
    """
    regions = tables["dim_region_district"].join(tables["dim_region_state"], "state_key")
    regions = regions.select("district_key", "state_name", F.col("district_name").alias("district"))
    crops = tables["dim_crop_sub_category"].join(tables["dim_crop_category"], "category_key")
    crops = crops.select("sub_category_key", F.col("category_name").alias("crop_category"), "growing_season")
    columns = [*REGION_LEVELS.values(), *CROP_LEVELS.values()]
    lowest = (
        tables["fact_crop_yield"]
        .select("district_key", "sub_category_key", "production_tons", "area_hectares")
        .join(regions, "district_key", "left")
        .join(crops, "sub_category_key", "left")
        .groupBy(*columns)
        .agg(F.count("*").alias("harvests"), F.sum("production_tons").alias("production"), F.sum("area_hectares").alias("area"))
    )
    state, district, category, season = columns
    pairs = [[*region, *crop] for region in ([], [state], [state, district]) for crop in ([], [category], [category, season])]
    totals = lowest.groupingSets([[F.col(c) for c in pair] for pair in pairs], *columns).agg(
        _level(REGION_LEVELS).alias("region_level"),
        _level(CROP_LEVELS).alias("crop_level"),
        F.sum("harvests").alias("harvests"),
        F.sum("production").cast("decimal(20,2)").alias("production_tons"),
        F.sum("area").cast("decimal(20,2)").alias("area_hectares"),
    )
    return totals.select("region_level", state, district, "crop_level", category, season, "harvests", "production_tons", "area_hectares")


def run_production_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the normalized warehouse and total its production at all levels."""
    root, tables = work_dir(spark, "drilldown"), build_normalized(Star.load(spark, base_dir))
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}")
    return production_drilldown({name: spark.read.parquet(f"{root}/{name}") for name in tables})


PRODUCTION_DRILLDOWN_SQL = """
WITH c AS (
  SELECT crop_key, crop_category, growing_season FROM dim_crop
  QUALIFY ROW_NUMBER() OVER (PARTITION BY crop_key ORDER BY crop_id NULLS LAST, crop_name NULLS LAST,
    crop_category NULLS LAST, growing_season NULLS LAST, expected_yield_per_hectare NULLS LAST) = 1),
r AS (
  SELECT region_key, state_name, district FROM dim_region
  QUALIFY ROW_NUMBER() OVER (PARTITION BY region_key ORDER BY region_id NULLS LAST, state_name NULLS LAST,
    district NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, climate_zone NULLS LAST) = 1)
SELECT ['all', '', 'state', 'district'][1 + 3 - GROUPING(state_name, district)] AS region_level, state_name, district,
       ['all', '', 'category', 'sub_category'][1 + 3 - GROUPING(crop_category, growing_season)] AS crop_level,
       crop_category, growing_season, COUNT(*) AS harvests,
       CAST(SUM(production_tons) AS DECIMAL(20,2)) AS production_tons,
       CAST(SUM(area_hectares) AS DECIMAL(20,2)) AS area_hectares
FROM fact_crop_yield f LEFT JOIN r ON f.region_key = r.region_key LEFT JOIN c ON f.crop_key = c.crop_key
GROUP BY GROUPING SETS (
  (), (state_name), (state_name, district),
  (crop_category), (state_name, crop_category), (state_name, district, crop_category),
  (crop_category, growing_season), (state_name, crop_category, growing_season),
  (state_name, district, crop_category, growing_season))
"""


def climate_zone_profile(star: Star) -> DataFrame:
    """Temperature and rainfall range of each climate zone, and the crops that reach their expected yield there.

    Means are compared by their sums over the same rows, which decimals hold exactly.
    """
    region = star.region.where("climate_zone is not null").select("region_key", "climate_zone")
    crop = star.crop.select("crop_key", "crop_name", "expected_yield_per_hectare")
    both = F.col("yield_per_hectare").isNotNull() & F.col("expected_yield_per_hectare").isNotNull()
    reached, expected = (F.sum(F.when(both, F.col(c))) for c in ("yield_per_hectare", "expected_yield_per_hectare"))
    ranges = {
        f"{short}_{name}": (short, column)
        for name, column in (("temperature", "temperature_celsius"), ("rainfall", "rainfall_mm"))
        for short in ("min", "max")
    }
    extreme = {"min": F.min, "max": F.max}
    per_crop = (
        star.fact.select("region_key", "crop_key", "yield_per_hectare", "temperature_celsius", "rainfall_mm")
        .join(region, "region_key")
        .join(crop, "crop_key")
        .groupBy("climate_zone", "crop_name")
        .agg((reached >= expected).alias("suits"), *[extreme[short](column).alias(name) for name, (short, column) in ranges.items()])
    )
    return per_crop.groupBy("climate_zone").agg(
        *[extreme[short](name).alias(name) for name, (short, _) in ranges.items()],
        F.array_sort(F.collect_list(F.when(F.col("suits"), F.col("crop_name")))).alias("suitable_crops"),
    )


def run_climate_zone_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return climate_zone_profile(Star.load(spark, base_dir))


CLIMATE_ZONE_PROFILE_SQL = """
WITH j AS (
  SELECT r.climate_zone, c.crop_name, f.temperature_celsius AS t, f.rainfall_mm AS m,
         f.yield_per_hectare AS y, c.expected_yield_per_hectare AS e
  FROM fact_crop_yield f JOIN dim_region r ON f.region_key = r.region_key JOIN dim_crop c ON f.crop_key = c.crop_key
  WHERE r.climate_zone IS NOT NULL),
s AS (
  SELECT climate_zone, crop_name FROM j WHERE crop_name IS NOT NULL AND y IS NOT NULL AND e IS NOT NULL
  GROUP BY ALL HAVING SUM(y) >= SUM(e))
SELECT climate_zone, MIN(t) AS min_temperature, MAX(t) AS max_temperature, MIN(m) AS min_rainfall, MAX(m) AS max_rainfall,
       COALESCE((SELECT list(crop_name ORDER BY crop_name) FROM s WHERE s.climate_zone = j.climate_zone), []) AS suitable_crops
FROM j GROUP BY climate_zone
"""
