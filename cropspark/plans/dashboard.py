"""Datasets behind the yield dashboard's cards and charts.

Each panel is one aggregate over the star warehouse. Shares and percents of a
whole are computed over the aggregated rows (a handful of categories, states or
conditions), never over fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropspark.functions.numeric import exact_mean, percent_of
from cropspark.session import named_dir
from cropspark.sources.tables import Star
from cropspark.sources.versions import latest_version, publish_version


def headline_stats(star: Star) -> DataFrame:
    """Total production, number of states, number of crops and mean yield."""
    region = star.region.select("region_key", "state_name")
    crop = star.crop.select("crop_key", "crop_name")
    joined = (
        star.fact.select("region_key", "crop_key", "production_tons", "yield_per_hectare")
        .join(region, "region_key")
        .join(crop, "crop_key")
    )
    return joined.agg(
        F.sum("production_tons").cast("decimal(20,2)").alias("total_production"),
        F.count_distinct("state_name").alias("state_count"),
        F.count_distinct("crop_name").alias("crop_count"),
        exact_mean("yield_per_hectare").alias("mean_yield"),
    )


HEADLINE_STATS_SQL = """
SELECT CAST(SUM(f.production_tons) AS DECIMAL(20,2)) AS total_production,
       CAST(COUNT(DISTINCT r.state_name) AS BIGINT) AS state_count,
       CAST(COUNT(DISTINCT c.crop_name) AS BIGINT) AS crop_count,
       CAST(SUM(f.yield_per_hectare) AS DOUBLE) / COUNT(f.yield_per_hectare) AS mean_yield
FROM fact_crop_yield f
JOIN dim_region r ON f.region_key = r.region_key
JOIN dim_crop c ON f.crop_key = c.crop_key
"""


def run_headline_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return headline_stats(Star.load(spark, base_dir))


def category_share(star: Star) -> DataFrame:
    """Percent of total production contributed by each crop category."""
    crop = star.crop.select("crop_key", "crop_category")
    per_category = (
        star.fact.select("crop_key", "production_tons")
        .join(crop, "crop_key")
        .groupBy("crop_category")
        .agg(F.sum("production_tons").alias("production"))
    )
    everything = Window.partitionBy()
    return per_category.select(
        "crop_category",
        "production",
        percent_of("production", F.sum("production").over(everything)).alias("share_percent"),
    ).orderBy(F.desc_nulls_last("production"), F.asc_nulls_last("crop_category"))


CATEGORY_SHARE_SQL = """
WITH g AS (
  SELECT c.crop_category, SUM(f.production_tons) AS production
  FROM fact_crop_yield f JOIN dim_crop c ON f.crop_key = c.crop_key
  GROUP BY c.crop_category)
SELECT crop_category, CAST(production AS DECIMAL(20,2)) AS production,
       CAST(100 * production AS DOUBLE)
         / NULLIF(CAST(SUM(production) OVER () AS DOUBLE), 0) AS share_percent
FROM g
"""


def run_category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_share(Star.load(spark, base_dir))


def yield_by_year(star: Star) -> DataFrame:
    """Mean yield per calendar year."""
    time = star.time.select("time_key", "year")
    return (
        star.fact.select("time_key", "yield_per_hectare")
        .join(time, "time_key")
        .groupBy("year")
        .agg(exact_mean("yield_per_hectare").alias("mean_yield"), F.count(F.lit(1)).alias("records"))
        .orderBy("year")
    )


YIELD_BY_YEAR_SQL = """
SELECT t.year,
       CAST(SUM(f.yield_per_hectare) AS DOUBLE) / COUNT(f.yield_per_hectare) AS mean_yield,
       CAST(COUNT(*) AS BIGINT) AS records
FROM fact_crop_yield f JOIN dim_time t ON f.time_key = t.time_key
GROUP BY t.year
"""


def run_yield_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return yield_by_year(Star.load(spark, base_dir))


def _top_by_production(grouped: DataFrame, name: str, n: int) -> DataFrame:
    order = Window.orderBy(F.desc_nulls_last("production"), F.asc_nulls_last(name))
    return (
        grouped.withColumn("position", F.row_number().over(order))
        .filter(F.col("position") <= n)
        .select("position", name, "production")
        .orderBy("position")
    )


def production_by_state(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` states with the largest total production."""
    region = star.region.select("region_key", "state_name")
    per_state = (
        star.fact.select("region_key", "production_tons")
        .join(region, "region_key")
        .groupBy("state_name")
        .agg(F.sum("production_tons").alias("production"))
    )
    return _top_by_production(per_state, "state_name", n)


PRODUCTION_BY_STATE_SQL = """
WITH g AS (
  SELECT r.state_name, SUM(f.production_tons) AS production
  FROM fact_crop_yield f JOIN dim_region r ON f.region_key = r.region_key
  GROUP BY r.state_name),
o AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY production DESC NULLS LAST,
                                 state_name ASC NULLS LAST) AS INTEGER) AS position,
         state_name, CAST(production AS DECIMAL(20,2)) AS production
  FROM g)
SELECT * FROM o WHERE position <= 5
"""


def run_production_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return production_by_state(Star.load(spark, base_dir))


def top_crops(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` crops with the largest total production."""
    crop = star.crop.select("crop_key", "crop_name")
    per_crop = (
        star.fact.select("crop_key", "production_tons")
        .join(crop, "crop_key")
        .groupBy("crop_name")
        .agg(F.sum("production_tons").alias("production"))
    )
    return _top_by_production(per_crop, "crop_name", n)


TOP_CROPS_SQL = """
WITH g AS (
  SELECT c.crop_name, SUM(f.production_tons) AS production
  FROM fact_crop_yield f JOIN dim_crop c ON f.crop_key = c.crop_key
  GROUP BY c.crop_name),
o AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY production DESC NULLS LAST,
                                 crop_name ASC NULLS LAST) AS INTEGER) AS position,
         crop_name, CAST(production AS DECIMAL(20,2)) AS production
  FROM g)
SELECT * FROM o WHERE position <= 10
"""


def run_top_crops(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_crops(Star.load(spark, base_dir))


def yield_by_weather(star: Star) -> DataFrame:
    """Mean yield per weather condition and as a percent of the best condition."""
    weather = star.weather.select("weather_key", "weather_condition")
    per_condition = (
        star.fact.select("weather_key", "yield_per_hectare")
        .join(weather, "weather_key")
        .filter(F.col("weather_condition").isNotNull())
        .groupBy("weather_condition")
        .agg(exact_mean("yield_per_hectare").alias("mean_yield"))
    )
    everything = Window.partitionBy()
    return per_condition.select(
        "weather_condition",
        "mean_yield",
        F.try_divide(F.col("mean_yield") * 100, F.max("mean_yield").over(everything)).alias(
            "percent_of_best"
        ),
    ).orderBy(F.desc_nulls_last("mean_yield"), "weather_condition")


YIELD_BY_WEATHER_SQL = """
WITH g AS (
  SELECT w.weather_condition,
         CAST(SUM(f.yield_per_hectare) AS DOUBLE) / COUNT(f.yield_per_hectare) AS mean_yield
  FROM fact_crop_yield f JOIN dim_weather w ON f.weather_key = w.weather_key
  WHERE w.weather_condition IS NOT NULL
  GROUP BY w.weather_condition)
SELECT weather_condition, mean_yield,
       mean_yield * 100 / NULLIF(MAX(mean_yield) OVER (), 0) AS percent_of_best
FROM g
"""


def run_yield_by_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return yield_by_weather(Star.load(spark, base_dir))


def seasonal_production(star: Star) -> DataFrame:
    """Production for every (season, crop) pair seen, zero where they never meet.

    The season axis is pivoted (its distinct values are bounded by
    ``spark.sql.pivotMaxValues``) and unpivoted again, which yields every pair
    without a cross join.
    """
    time = star.time.select("time_key", "season")
    crop = star.crop.select("crop_key", "crop_name")
    joined = (
        star.fact.select("time_key", "crop_key", "production_tons")
        .join(time, "time_key")
        .join(crop, "crop_key")
    )
    wide = joined.groupBy("crop_name").pivot("season").agg(F.sum("production_tons"))
    seasons = [c for c in wide.columns if c != "crop_name"]
    zero = F.lit(0).cast("decimal(20,2)")
    if not seasons:  # no harvest meets a season: there is nothing to unpivot
        return wide.select(F.lit(None).cast("string").alias("season"), "crop_name", zero.alias("production")).limit(0)
    long = wide.unpivot("crop_name", [F.col(f"`{s}`").alias(s) for s in seasons], "season", "production")
    return long.select(
        "season", "crop_name", F.coalesce(F.col("production"), zero).cast("decimal(20,2)").alias("production")
    ).orderBy("season", F.asc_nulls_last("crop_name"))


SEASONAL_PRODUCTION_SQL = """
WITH j AS (
  SELECT t.season, c.crop_name, f.production_tons
  FROM fact_crop_yield f
  JOIN dim_time t ON f.time_key = t.time_key
  JOIN dim_crop c ON f.crop_key = c.crop_key),
s AS (SELECT DISTINCT season FROM j),
k AS (SELECT DISTINCT crop_name FROM j),
g AS (SELECT season, crop_name, SUM(production_tons) AS production FROM j
      GROUP BY season, crop_name)
SELECT s.season, k.crop_name,
       CAST(COALESCE(g.production, 0) AS DECIMAL(20,2)) AS production
FROM s CROSS JOIN k
LEFT JOIN g ON g.season = s.season AND g.crop_name IS NOT DISTINCT FROM k.crop_name
"""


def run_seasonal_production(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_production(Star.load(spark, base_dir))


# --- all panels as one published set ------------------------------------------------

def dashboard_panels(star: Star) -> DataFrame:
    """Every value that the dashboard shows, as (panel, series, label, value)."""
    panels = {
        "category_share": (category_share(star), None, "crop_category", "share_percent"),
        "yield_by_year": (yield_by_year(star), None, "year", "mean_yield"),
        "production_by_state": (production_by_state(star), None, "state_name", "production"),
        "yield_by_weather": (yield_by_weather(star), None, "weather_condition", "percent_of_best"),
        "seasonal_production": (seasonal_production(star), "crop_name", "season", "production"),
        "top_crops": (top_crops(star), None, "crop_name", "production"),
    }
    headline = headline_stats(star)
    figures = F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("value")) for c in headline.columns]))
    rows = [headline.select(figures.alias("_figure")).select(F.lit("headline_stats").alias("panel"), F.lit(None).cast("string").alias("series"), "_figure.*")]
    for panel, (data, series, label, value) in panels.items():
        rows.append(
            data.select(
                F.lit(panel).alias("panel"),
                (F.col(series) if series else F.lit(None).cast("string")).alias("series"),
                F.col(label).cast("string").alias("label"),
                F.col(value).cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def refresh_dashboard(star: Star, location: str) -> DataFrame:
    """Replace the panels stored at ``location`` as one set, and return them as readers see them."""
    publish_version(dashboard_panels(star), location)
    return latest_version(star.fact.sparkSession, location)


def run_refresh_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish all panels of these tables in the shared folder, where later sessions find them."""
    return refresh_dashboard(Star.load(spark, base_dir), named_dir(spark, "dashboard", base_dir))
