"""Building and checking the star and normalized warehouses.

Surrogate keys are ``xxhash64`` of the natural key with a null marker per
column, computed row by row: assigning keys needs no shuffle, no global
numbering and no lookup table, and a dimension is one ``distinct``. Hashes of
billions of rows can collide. Building the star therefore looks for keys that two
dimension rows share and gives all but one of the rows another key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.functions.bands import safe_ratio
from cropspark.functions.numeric import exact_mean
from cropspark.operators.relational import aggregate_measures, join_kind_sizes
from cropspark.session import work_dir
from cropspark.sources.tables import FACT_FOREIGN_KEYS, STAR_KEYS, Star, read_table


def surrogate_key(*cols: str, floating: tuple[str, ...] = (), attempt: int = 0) -> Column:
    """Hash key of a natural key; equal keys (nulls equal to nulls) hash equally.

    Each ``attempt`` gives another hash, for keys that collide in the one before.

    Columns named in ``floating`` are doubles: -0.0 and 0.0 are equal keys, and
    so are all NaNs, so both are brought to one bit pattern before hashing.
    """
    parts = [F.lit(attempt)] if attempt else []
    for c in cols:
        value = F.col(c)
        if c in floating:
            value = F.when(F.isnan(value), F.lit(float("nan"))).otherwise(value + F.lit(0.0))
        parts += [F.col(c).isNull(), value]
    return F.xxhash64(*parts)


# --- key checks ------------------------------------------------------------

def key_violations(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Primary-key values held by more than one row, and null primary keys.

    Counts per key are aggregated partially before the shuffle, so a hot key
    adds one count, not its rows, to the exchange.
    """
    parts = []
    for name, key in keys.items():
        counts = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        bad = counts.where(F.col(key).isNull() | (F.col("occurrences") > 1))
        parts.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col(key).cast("long").alias("key_value"),
                F.col("occurrences").cast("long"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def star_tables(star: Star) -> dict[str, DataFrame]:
    return {
        "fact_crop_yield": star.fact,
        "dim_crop": star.crop,
        "dim_region": star.region,
        "dim_weather": star.weather,
        "dim_time": star.time,
        "dim_soil": star.soil,
    }


def run_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_violations(star_tables(Star.load(spark, base_dir)), STAR_KEYS)


def _key_violations_sql() -> str:
    parts = []
    for t, k in STAR_KEYS.items():
        parts.append(
            f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS BIGINT) AS key_value, "
            f"CAST(COUNT(*) AS BIGINT) AS occurrences FROM {t} GROUP BY {k} "
            f"HAVING COUNT(*) > 1 OR {k} IS NULL"
        )
    return "\nUNION ALL\n".join(parts)


KEY_VIOLATIONS_SQL = _key_violations_sql()


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame], foreign_keys: dict[str, str], dim_keys: dict[str, str]) -> DataFrame:
    """Non-null foreign-key values of the fact with no parent row, and their row counts.

    One scan of the fact turns every row into (key column, value) pairs, which
    are counted per value (partially, before the shuffle); the counts are
    anti-joined with the union of the dimensions' keys, so only distinct key
    values take part in the join.
    """
    pairs = F.array(
        *[F.struct(F.lit(fk).alias("key_column"), F.col(fk).cast("long").alias("key_value")) for fk in foreign_keys]
    )
    used = (
        fact.select(F.explode(pairs).alias("p"))
        .select("p.*")
        .where(F.col("key_value").isNotNull())
        .groupBy("key_column", "key_value")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    parents = reduce(
        DataFrame.unionByName,
        [
            dims[dim].select(F.lit(fk).alias("key_column"), F.col(dim_keys[dim]).cast("long").alias("key_value"))
            for fk, dim in foreign_keys.items()
        ],
    ).distinct()
    return used.join(parents, ["key_column", "key_value"], "left_anti").select(
        "key_column", "key_value", F.col("fact_rows").cast("long")
    )


def run_orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return orphan_keys(star.fact, star_tables(star), FACT_FOREIGN_KEYS, STAR_KEYS)


def _orphan_sql() -> str:
    parts = []
    for fk, dim in FACT_FOREIGN_KEYS.items():
        pk = STAR_KEYS[dim]
        parts.append(
            f"SELECT '{fk}' AS key_column, CAST(f.{fk} AS BIGINT) AS key_value, "
            f"CAST(COUNT(*) AS BIGINT) AS fact_rows FROM fact_crop_yield f "
            f"WHERE f.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{pk} = f.{fk}) "
            f"GROUP BY f.{fk}"
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_KEYS_SQL = _orphan_sql()


# --- stored yield summary --------------------------------------------------

def yield_summary(star: Star) -> DataFrame:
    """Mean yield and total production by state, crop and year."""
    region = star.region.select("region_key", "state_name")
    crop = star.crop.select("crop_key", "crop_name")
    time = star.time.select("time_key", "year")
    return (
        star.fact.select("region_key", "crop_key", "time_key", "production_tons", "yield_per_hectare")
        .join(region, "region_key")
        .join(crop, "crop_key")
        .join(time, "time_key")
        .groupBy("state_name", "crop_name", "year")
        .agg(
            exact_mean("yield_per_hectare").alias("avg_yield"),
            F.sum("production_tons").cast("decimal(20,2)").alias("total_production"),
        )
    )


YIELD_SUMMARY_SQL = """
SELECT r.state_name, c.crop_name, t.year,
       CAST(SUM(f.yield_per_hectare) AS DOUBLE) / COUNT(f.yield_per_hectare) AS avg_yield,
       CAST(SUM(f.production_tons) AS DECIMAL(20,2)) AS total_production
FROM fact_crop_yield f
JOIN dim_region r ON f.region_key = r.region_key
JOIN dim_crop c ON f.crop_key = c.crop_key
JOIN dim_time t ON f.time_key = t.time_key
GROUP BY r.state_name, c.crop_name, t.year
"""


def refresh_table(spark: SparkSession, df: DataFrame, table: str, root: str) -> DataFrame:
    """Replace a catalog table's contents as a whole.

    The new contents are written to a fresh folder under ``root``; only after
    the write succeeds is the table pointed at it, a single catalog update, so
    readers see the old or the new version and never a partial write.
    """
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=version, source="parquet")
    return spark.table(table)


def run_refresh_yield_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return refresh_table(spark, yield_summary(star), "yield_summary", work_dir(spark, "yield_summary"))


# --- calendar dimension ------------------------------------------------------

# Growing season of each calendar month: kharif June-October, summer April-May,
# rabi otherwise; the kharif months are the peak season.
SEASON_BY_MONTH = {
    1: "rabi", 2: "rabi", 3: "rabi", 4: "summer", 5: "summer", 6: "kharif",
    7: "kharif", 8: "kharif", 9: "kharif", 10: "kharif", 11: "rabi", 12: "rabi",
}
PEAK_SEASONS = ("kharif",)


def calendar_dimension(
    first: Column, last: Column, spark: SparkSession, season_by_month: dict[int, str] = SEASON_BY_MONTH
) -> DataFrame:
    """One row per day from ``first`` to ``last`` (date columns of a one-row frame's scope).

    The day sequence is generated by ``sequence`` and exploded, so it is one
    narrow projection; the season rule is a parameter.
    """
    season = F.element_at(
        F.create_map(*[x for m, name in season_by_month.items() for x in (F.lit(m), F.lit(name))]),
        F.month("full_date"),
    )
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("full_date"))
    return days.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date")).cast("long").alias("time_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day_of_month"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        season.alias("season"),
        season.isin(*PEAK_SEASONS).alias("is_peak_season"),
    )


def run_calendar_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar dimension covering every valid harvest date of the fact table."""
    fact = read_table(spark, base_dir, "fact_crop_yield")
    dates = fact.select(F.try_to_date(F.col("time_key").cast("string"), "yyyyMMdd").alias("d"))
    bounds = dates.agg(F.min("d").alias("first"), F.max("d").alias("last")).first()
    if bounds["first"] is None:
        return calendar_dimension(F.lit(None).cast("date"), F.lit(None).cast("date"), spark).limit(0)
    return calendar_dimension(F.lit(bounds["first"]), F.lit(bounds["last"]), spark)


CALENDAR_DIMENSION_SQL = """
WITH b AS (
  SELECT MIN(TRY_STRPTIME(CAST(time_key AS VARCHAR), '%Y%m%d'))::DATE AS f,
         MAX(TRY_STRPTIME(CAST(time_key AS VARCHAR), '%Y%m%d'))::DATE AS l
  FROM fact_crop_yield)
SELECT time_key, full_date, day_of_month, month, quarter, year, season, is_peak_season
FROM dim_time, b WHERE full_date BETWEEN b.f AND b.l
"""


# --- building the star from observations -----------------------------------

STAR_NATURAL_KEYS = {
    "crop": ("crop_key", ["Crop", "Crop_Type"]),
    "region": ("region_key", ["State_Name", "District_Name"]),
    "weather": ("weather_key", ["temperature", "rainfall"]),
    "soil": ("soil_key", ["pH", "N", "P", "K"]),
    "time": ("time_key", ["year"]),
}


@dataclass
class BuiltStar:
    fact: DataFrame
    dims: dict[str, DataFrame]
    key_report: DataFrame
    orphan_report: DataFrame


def distinct_keys(dim: DataFrame, key: str, make_key: Callable[[int], Column], path: str) -> DataFrame:
    """Write ``dim`` so that no two rows share a ``key``.

    Where rows do, the smallest keeps the key and the others get that of the next attempt,
    until all differ. Usually one check finds nothing and the first version stands.
    """
    spark, natural = dim.sparkSession, [c for c in dim.columns if c != key]
    dim.write.mode("overwrite").parquet(path)
    for attempt in count(1):
        dim = spark.read.parquet(path)
        shared = dim.groupBy(key).agg(F.count("*").alias("_rows"), F.min(F.struct(*natural)).alias("_first")).where("_rows > 1")
        if shared.isEmpty():
            return dim
        stays = F.col("_rows").isNull() | F.struct(*natural).eqNullSafe(F.col("_first"))
        moved = dim.join(shared, key, "left").withColumn(key, F.when(stays, F.col(key)).otherwise(make_key(attempt)))
        path = f"{path}-{attempt}"
        moved.select(*dim.columns).write.mode("overwrite").parquet(path)


def write_star(
    spark: SparkSession, observations: DataFrame, root: str, hash_key: Callable[..., Column] = surrogate_key
) -> BuiltStar:
    """Build, write and check a star: five dimensions, the fact and two reports."""
    # The input feeds five dimensions and the fact: keep it once on the
    # executors (memory, spilling to disk) instead of reading it six times.
    observations = observations.persist(StorageLevel.MEMORY_AND_DISK)
    floating = tuple(c for c, kind in observations.dtypes if kind in ("double", "float"))
    fact, stored = observations.withColumn("year", F.col("Crop_Year").cast("int")), {}
    for name, (key, natural) in STAR_NATURAL_KEYS.items():
        make_key = partial(hash_key, *natural, floating=floating)
        fact = fact.withColumn(key, make_key())
        dim = distinct_keys(
            fact.select(key, *natural).distinct(), key, lambda attempt, make_key=make_key: make_key(attempt=attempt), f"{root}/dim_{name}"
        )
        stored[f"dim_{name}"] = dim
        moved = dim.where(F.col(key) != make_key())
        if not moved.isEmpty():
            moved = moved.select(*[F.col(c).alias(f"_{c}") for c in dim.columns])
            same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in natural])
            fact = fact.join(moved, same, "left").withColumn(key, F.coalesce(f"_{key}", key)).drop(*moved.columns)
    fact.select(
        "_id",
        "crop_key",
        "region_key",
        "weather_key",
        "soil_key",
        "time_key",
        "year",
        F.col("Production_in_tons").cast("double").alias("production_tons"),
        F.col("Area_in_hectares").cast("double").alias("area_hectares"),
        safe_ratio(F.col("Production_in_tons"), F.col("Area_in_hectares")).alias("yield_per_hectare"),
    ).write.mode("overwrite").parquet(f"{root}/fact")
    stored_fact = spark.read.parquet(f"{root}/fact")
    dim_keys = {f"dim_{name}": key for name, (key, _) in STAR_NATURAL_KEYS.items()}
    keys = key_violations(stored, dim_keys)
    keys.write.mode("overwrite").parquet(f"{root}/report_key_violations")
    orphans = orphan_keys(stored_fact, stored, {key: dim for dim, key in dim_keys.items()}, dim_keys)
    orphans.write.mode("overwrite").parquet(f"{root}/report_orphan_keys")
    observations.unpersist()
    return BuiltStar(
        fact=stored_fact,
        dims=stored,
        key_report=spark.read.parquet(f"{root}/report_key_violations"),
        orphan_report=spark.read.parquet(f"{root}/report_orphan_keys"),
    )


def run_build_star(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = read_table(spark, base_dir, "crop_observations")
    built = write_star(spark, obs, work_dir(spark, "star"))
    return built.fact.drop("time_key")


# --- normalized warehouse --------------------------------------------------

def one_row_per_key(dim: DataFrame, key: str) -> DataFrame:
    """The smallest row of every key that is not null, comparing columns in order, nulls last."""
    rest = [c for c in dim.columns if c != key]
    order = F.struct(*[part for c in rest for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))])
    rows = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_row"))
    return rows.select(key, "_row.*").select(*dim.columns)


def build_normalized(star: Star) -> dict[str, DataFrame]:
    """Split the star's dimensions into hierarchies and re-key the fact.

    Crop: category -> sub-category (category and growing season) -> crop.
    Region: climate zone; state -> district. Soil: soil type -> subtype (one soil
    profile). Each level's key hashes its full parent path, so equal names under
    different parents stay apart. The fact points to the lowest levels and to the
    crop's sub-category. Each level has one row per key, so joining it adds no facts.
    """
    crop = one_row_per_key(star.crop, "crop_key")
    category = crop.select(surrogate_key("crop_category").alias("category_key"), F.col("crop_category").alias("category_name")).distinct()
    sub = crop.select(
        surrogate_key("crop_category", "growing_season").alias("sub_category_key"),
        surrogate_key("crop_category").alias("category_key"),
        F.col("growing_season").alias("sub_category_name"),
        "growing_season",
    ).distinct()
    crop_level = crop.select(
        "crop_key",
        surrogate_key("crop_category", "growing_season").alias("sub_category_key"),
        "crop_id",
        "crop_name",
        "expected_yield_per_hectare",
    )
    region = one_row_per_key(star.region, "region_key")
    zone = region.select(surrogate_key("climate_zone").alias("climate_zone_key"), F.col("climate_zone").alias("climate_zone_name")).distinct()
    state = region.select(surrogate_key("state_name").alias("state_key"), "state_name").distinct()
    district = region.select(
        F.col("region_key").alias("district_key"),
        surrogate_key("state_name").alias("state_key"),
        "region_id",
        F.col("district").alias("district_name"),
        "latitude",
        "longitude",
        surrogate_key("climate_zone").alias("climate_zone_key"),
    )
    profiles = one_row_per_key(star.soil, "soil_key")
    soil_type = profiles.select(surrogate_key("soil_type").alias("soil_type_key"), F.col("soil_type").alias("soil_type_name")).distinct()
    soil = profiles.select(
        F.col("soil_key").alias("soil_subtype_key"),
        "soil_id",
        surrogate_key("soil_type").alias("soil_type_key"),
        "ph_level",
        "nitrogen_content",
        "phosphorus_content",
        "potassium_content",
        "organic_matter_percent",
    )
    fact = star.fact.join(crop_level.select("crop_key", "sub_category_key"), "crop_key", "left").select(
        "yield_id",
        "crop_key",
        "sub_category_key",
        F.col("region_key").alias("district_key"),
        "weather_key",
        "time_key",
        F.col("soil_key").alias("soil_subtype_key"),
        "production_tons",
        "area_hectares",
        "yield_per_hectare",
        "created_at",
    )
    return {
        "dim_crop_category": category,
        "dim_crop_sub_category": sub,
        "dim_crop": crop_level,
        "dim_climate_zone": zone,
        "dim_region_state": state,
        "dim_region_district": district,
        "dim_soil_type": soil_type,
        "dim_soil_subtype": soil,
        "dim_weather": one_row_per_key(star.weather, "weather_key"),
        "dim_time": one_row_per_key(star.time, "time_key"),
        "fact_crop_yield": fact,
    }


def run_build_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the normalized warehouse and return its re-keyed fact table read back."""
    root = work_dir(spark, "normalized")
    for name, df in build_normalized(Star.load(spark, base_dir)).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/fact_crop_yield")


# --- generic aggregation and join sizes -------------------------------------

FACT_MEASURES = {
    "production_tons": ["sum", "avg"],
    "area_hectares": ["count"],
    "yield_per_hectare": ["min", "max"],
}


def run_aggregate_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = read_table(spark, base_dir, "fact_crop_yield")
    return aggregate_measures(fact, ["crop_key", "region_key"], FACT_MEASURES)


AGGREGATE_MEASURES_SQL = """
SELECT crop_key, region_key,
       CAST(SUM(production_tons) AS DECIMAL(20,2)) AS production_tons_sum,
       CAST(SUM(production_tons) AS DOUBLE) / COUNT(production_tons) AS production_tons_avg,
       CAST(COUNT(area_hectares) AS BIGINT) AS area_hectares_count,
       MIN(yield_per_hectare) AS yield_per_hectare_min,
       MAX(yield_per_hectare) AS yield_per_hectare_max
FROM fact_crop_yield GROUP BY crop_key, region_key
"""


def run_join_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    star = Star.load(spark, base_dir)
    return join_kind_sizes(star.fact.select("region_key"), star.region.select("region_key"), "region_key")


JOIN_KINDS_SQL = """
SELECT 'inner' AS how, CAST(COUNT(*) AS BIGINT) AS result_rows, CAST(0 AS BIGINT) AS unmatched_left,
       CAST(0 AS BIGINT) AS unmatched_right
FROM fact_crop_yield f JOIN dim_region r ON f.region_key = r.region_key
UNION ALL
SELECT 'left', COUNT(*), CAST(COUNT(*) FILTER (WHERE r.region_key IS NULL) AS BIGINT), 0
FROM fact_crop_yield f LEFT JOIN dim_region r ON f.region_key = r.region_key
UNION ALL
SELECT 'right', COUNT(*), 0, CAST(COUNT(*) FILTER (WHERE f.region_key IS NULL) AS BIGINT)
FROM fact_crop_yield f RIGHT JOIN dim_region r ON f.region_key = r.region_key
UNION ALL
SELECT 'full', COUNT(*), CAST(COUNT(*) FILTER (WHERE r.region_key IS NULL) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE f.yield_id IS NULL) AS BIGINT)
FROM fact_crop_yield f FULL JOIN dim_region r ON f.region_key = r.region_key
UNION ALL
SELECT 'left_semi', COUNT(*), 0, 0 FROM fact_crop_yield f
WHERE EXISTS (SELECT 1 FROM dim_region r WHERE r.region_key = f.region_key)
UNION ALL
SELECT 'left_anti', COUNT(*), COUNT(*), 0 FROM fact_crop_yield f
WHERE NOT EXISTS (SELECT 1 FROM dim_region r WHERE r.region_key = f.region_key)
UNION ALL
SELECT 'cross', (SELECT COUNT(*) FROM fact_crop_yield) * (SELECT COUNT(*) FROM dim_region), 0, 0
"""
