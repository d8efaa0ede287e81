"""Loading new observation documents into a stored star warehouse, load by load.

A stored warehouse has a folder for each table and in it one for each load. A load only
adds files: earlier facts are neither read nor written again. The documents of a load are
listed in ``loaded`` as its last step, so a load that broke off is done again in full and
replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.functions.bands import safe_ratio
from cropspark.plans.monitoring import plain_name
from cropspark.session import work_dir
from cropspark.sources.tables import Star, read_table

LOADED = """_id string, yield_id long, crop_key long, new_crop boolean, region_key long, new_region boolean,
    time_key long, production_tons double, area_hectares double, yield_per_hectare double"""

#: Fact columns and the document fields they are filled from.
FACT_FIELDS = {
    "n_content": "N",
    "p_content": "P",
    "k_content": "K",
    "ph_level": "pH",
    "rainfall_mm": "rainfall",
    "temperature_celsius": "temperature",
    "created_at": "recorded_at",
}


def open_warehouse(star: Star, root: str) -> None:
    """Store the tables that loads need, as load 0 of a new warehouse at ``root``."""
    tables = {"fact_crop_yield": star.fact, "dim_crop": star.crop, "dim_region": star.region, "dim_time": star.time}
    for name, table in tables.items():
        table.write.parquet(f"{root}/{name}/load=0")
    star.fact.sparkSession.createDataFrame([], LOADED).write.parquet(f"{root}/loaded/load=0")


def stored_table(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame:
    """A table of the warehouse, with all loads or those ``before`` one."""
    rows = spark.read.parquet(f"{root}/{name}")
    return (rows if before is None else rows.where(F.col("load") < before)).drop("load")


def _largest(key: str, *tables: DataFrame) -> int:
    return max(table.agg(F.max(key)).first()[0] or 0 for table in tables)


def _with_dimension(
    docs: DataFrame, root: str, load: int, dim_name: str, key: str, fields: dict[str, str], new: str
) -> DataFrame:
    """``docs`` with the ``key`` of the dimension row that has their names; missing rows are added first.

    ``fields`` maps the dimension's name columns to those of the documents.
    """
    spark = docs.sparkSession
    dim = stored_table(spark, root, dim_name, load)
    last = _largest(key, dim, stored_table(spark, root, "fact_crop_yield", load))
    names = [f"_{column}" for column in fields]
    known = dim.select(*[plain_name(column).alias(name) for column, name in zip(fields, names)])
    wanted = docs.select(*[plain_name(field).alias(name) for field, name in zip(fields.values(), names)], *fields.values())
    wanted = wanted.dropna(subset=names).groupBy(*names).agg(*[F.min(F.trim(field)).alias(column) for column, field in fields.items()])
    added = wanted.join(known, names, "left_anti").withColumn(key, F.monotonically_increasing_id() + last + 1)
    types = dict(dim.dtypes)
    added = added.select(*[(F.col(c) if c in (key, *fields) else F.lit(None)).cast(types[c]).alias(c) for c in dim.columns])
    added.write.mode("overwrite").parquet(f"{root}/{dim_name}/load={load}")

    # All the new keys are larger than any earlier one.
    rows = dim.union(spark.read.parquet(f"{root}/{dim_name}/load={load}"))
    keys = rows.groupBy(*[plain_name(column).alias(name) for column, name in zip(fields, names)]).agg(F.min(key).alias(key))
    docs = docs.withColumns({name: plain_name(field) for field, name in zip(fields.values(), names)})
    return docs.join(keys, names, "left").drop(*names).withColumn(new, F.coalesce(F.col(key) > last, F.lit(False)))


def _with_time(docs: DataFrame, time: DataFrame) -> DataFrame:
    """``docs`` with the first time key of their year and season, or else of their year."""
    seasons = time.groupBy(F.col("year").alias("Crop_Year"), plain_name("season").alias("_season")).agg(F.min("time_key").alias("_in_season"))
    years = seasons.groupBy("Crop_Year").agg(F.min("_in_season").alias("_in_year"))
    docs = docs.withColumn("_season", plain_name("Crop_Type")).join(seasons, ["Crop_Year", "_season"], "left").join(years, "Crop_Year", "left")
    return docs.withColumn("time_key", F.coalesce("_in_season", "_in_year")).drop("_season", "_in_season", "_in_year")


def append_observations(observations: DataFrame, root: str) -> DataFrame:
    """Add the harvests of documents that the warehouse at ``root`` has not loaded yet.

    Returns one row for each document ever loaded. Figures keep the documents' precision
    there; in the fact they take its column types, and one that does not fit is null.
    """
    spark = observations.sparkSession
    load = 1 + (spark.read.parquet(f"{root}/loaded").agg(F.max("load")).first()[0] or 0)
    docs = observations.join(stored_table(spark, root, "loaded", load).select("_id"), "_id", "left_anti")
    docs = _with_dimension(docs, root, load, "dim_crop", "crop_key", {"crop_name": "Crop"}, "new_crop")
    region = {"state_name": "State_Name", "district": "District_Name"}
    docs = _with_dimension(docs, root, load, "dim_region", "region_key", region, "new_region")
    docs = _with_time(docs, stored_table(spark, root, "dim_time", load))

    fact = stored_table(spark, root, "fact_crop_yield", load)
    harvests = docs.withColumns(
        {
            "yield_id": F.monotonically_increasing_id() + _largest("yield_id", fact) + 1,
            "production_tons": F.col("Production_in_tons").cast("double"),
            "area_hectares": F.col("Area_in_hectares").cast("double"),
            "yield_per_hectare": safe_ratio(F.col("Production_in_tons"), F.col("Area_in_hectares")),
        }
    )
    # Stored before they are used twice, so that ids are given once.
    harvests.write.mode("overwrite").parquet(f"{root}/staged/load={load}")
    harvests = spark.read.parquet(f"{root}/staged/load={load}")
    rows = harvests.withColumns({column: F.col(field) for column, field in FACT_FIELDS.items()})
    values = [(F.col(c) if c in rows.columns else F.lit(None)).try_cast(kind).alias(c) for c, kind in fact.dtypes]
    rows.select(*values).write.mode("overwrite").parquet(f"{root}/fact_crop_yield/load={load}")
    columns = stored_table(spark, root, "loaded", 1).columns
    harvests.select(*columns).write.mode("overwrite").parquet(f"{root}/loaded/load={load}")
    return stored_table(spark, root, "loaded")


def run_append_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open a warehouse with the star's tables and load all observation documents into it."""
    root = work_dir(spark, "warehouse")
    open_warehouse(Star.load(spark, base_dir), root)
    return append_observations(read_table(spark, base_dir, "crop_observations"), root)


# All columns but the new keys, which only have to be unused and shared by equal names.
APPENDED_OBSERVATIONS_SQL = """
WITH c AS (SELECT lower(trim(crop_name, ' ')) AS n, MIN(crop_key) AS k FROM dim_crop GROUP BY 1),
r AS (SELECT lower(trim(state_name, ' ')) AS s, lower(trim(district, ' ')) AS d, MIN(region_key) AS k FROM dim_region GROUP BY 1, 2),
t AS (SELECT year, season, MIN(time_key) AS k FROM dim_time GROUP BY 1, 2),
y AS (SELECT year, MIN(time_key) AS k FROM dim_time GROUP BY 1)
SELECT _id, c.k AS crop_key, o.Crop IS NOT NULL AND c.k IS NULL AS new_crop, r.k AS region_key,
       State_Name IS NOT NULL AND District_Name IS NOT NULL AND r.k IS NULL AS new_region, COALESCE(t.k, y.k) AS time_key,
       Production_in_tons AS production_tons, Area_in_hectares AS area_hectares,
       CASE WHEN Area_in_hectares <> 0 THEN Production_in_tons / Area_in_hectares END AS yield_per_hectare
FROM crop_observations o
LEFT JOIN c ON lower(trim(o.Crop, ' ')) = c.n
LEFT JOIN r ON lower(trim(o.State_Name, ' ')) = r.s AND lower(trim(o.District_Name, ' ')) = r.d
LEFT JOIN t ON o.Crop_Year = t.year AND lower(trim(o.Crop_Type, ' ')) = lower(t.season)
LEFT JOIN y ON o.Crop_Year = y.year
"""
