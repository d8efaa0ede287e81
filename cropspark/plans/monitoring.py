"""Checks that run after a load: do warehouse and source agree, and does new data still look like the old?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.ml.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from cropspark.operators.ranking import ranked_values
from cropspark.plans.warehouse import one_row_per_key
from cropspark.sources.tables import Star, read_table

# --- warehouse against source documents ------------------------------------------


def plain_name(column: str) -> Column:
    """A name in lower case without outer spaces, as names are compared across systems."""
    return F.lower(F.trim(column))


def _tons(column: str) -> Column:
    return F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0))


def reconcile(star: Star, observations: DataFrame) -> DataFrame:
    """Rows and production per state, crop and year in the warehouse and in its source documents.

    Facts are added up by their keys before names are looked up, so a crop or region with
    most of the harvests brings few rows to the joins. Every fact and document counts, also
    those whose keys or names are unknown.
    """
    keys = ["region_key", "crop_key", "time_key"]
    facts = star.fact.groupBy(*keys).agg(F.count("*").alias("harvests"), F.sum("production_tons").alias("warehouse_tons"))
    for dim, key in zip((star.region, star.crop, star.time), keys):
        facts = facts.join(one_row_per_key(dim, key), key, "left")
    stored = facts.select(
        plain_name("state_name").alias("state_name"),
        plain_name("crop_name").alias("crop_name"),
        "year",
        F.lit(0).cast("long").alias("documents"),
        "harvests",
        F.lit(0.0).alias("document_tons"),
        _tons("warehouse_tons").alias("warehouse_tons"),
    )
    source = observations.select(
        plain_name("State_Name").alias("state_name"),
        plain_name("Crop").alias("crop_name"),
        F.col("Crop_Year").cast("int").alias("year"),
        F.lit(1).cast("long").alias("documents"),
        F.lit(0).cast("long").alias("harvests"),
        _tons("Production_in_tons").alias("document_tons"),
        F.lit(0.0).alias("warehouse_tons"),
    )
    counted = ("documents", "harvests", "document_tons", "warehouse_tons")
    totals = stored.unionByName(source).groupBy("state_name", "crop_name", "year").agg(*[F.sum(c).alias(c) for c in counted])
    return totals.withColumn("difference_tons", F.col("warehouse_tons") - F.col("document_tons"))


def run_reconcile_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harvests and production per state, crop and year on both sides, with the difference."""
    return reconcile(Star.load(spark, base_dir), read_table(spark, base_dir, "crop_observations"))


RECONCILE_WAREHOUSE_SQL = """
WITH c AS (
  SELECT crop_key, crop_name FROM dim_crop
  QUALIFY ROW_NUMBER() OVER (PARTITION BY crop_key ORDER BY crop_id NULLS LAST, crop_name NULLS LAST) = 1),
r AS (
  SELECT region_key, state_name FROM dim_region
  QUALIFY ROW_NUMBER() OVER (PARTITION BY region_key ORDER BY region_id NULLS LAST, state_name NULLS LAST) = 1),
b AS (
  SELECT lower(trim(r.state_name, ' ')) AS state_name, lower(trim(c.crop_name, ' ')) AS crop_name, t.year,
         0 AS documents, 1 AS harvests, 0.0::DOUBLE AS d, COALESCE(f.production_tons, 0)::DOUBLE AS w
  FROM fact_crop_yield f LEFT JOIN r ON f.region_key = r.region_key LEFT JOIN c ON f.crop_key = c.crop_key
  LEFT JOIN dim_time t ON f.time_key = t.time_key
  UNION ALL
  SELECT lower(trim(State_Name, ' ')), lower(trim(Crop, ' ')), Crop_Year, 1, 0,
         CASE WHEN isnan(Production_in_tons) THEN 0 ELSE COALESCE(Production_in_tons, 0) END, 0
  FROM crop_observations)
SELECT state_name, crop_name, year, CAST(SUM(documents) AS BIGINT) AS documents, CAST(SUM(harvests) AS BIGINT) AS harvests,
       SUM(d) AS document_tons, SUM(w) AS warehouse_tons, SUM(w) - SUM(d) AS difference_tons
FROM b GROUP BY ALL
"""


# --- drift of the model's features ---------------------------------------------------


def _sides(rows: DataFrame, features: list[str], value: Column, kind: str) -> DataFrame:
    """How often each value (name, value) of each feature occurs in earlier and in recent rows."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast(kind).alias("value")) for c in features]))
    long = rows.select("recent", pairs.alias("_pair")).select("recent", "_pair.name", value.alias("value"))
    counts = [F.count_if(~F.col("recent")).alias("earlier"), F.count_if("recent").alias("newer")]
    return long.where("value is not null").groupBy("name", "value").agg(*counts)


def feature_drift(observations: DataFrame, recent_year: int | None = None) -> DataFrame:
    """How far the values of each model feature in ``recent_year`` (the latest by default) are from earlier ones.

    For numbers the distance is the largest difference between the two cumulative shares, for
    texts half the sum of the differences of all shares: 0 for equal distributions, 1 for such
    that have no value in common. Equal values are counted first, and the counts are added up
    in order over many tasks.
    """
    dated = observations.where("Crop_Year is not null")
    if recent_year is None:
        recent_year = dated.agg(F.max("Crop_Year")).first()[0]
    year = F.lit(recent_year).cast("int")
    rows = dated.where(F.col("Crop_Year") <= year).select((F.col("Crop_Year") == year).alias("recent"), *FEATURES)

    numbers = _sides(rows, NUMERIC_FEATURES, F.nanvl("_pair.value", F.lit(None).cast("double")), "double")
    upto = [
        ranked_values(numbers, side).select("name", "value", (F.col("last") + 1).alias(f"{side}_upto"), F.col("total").alias(f"{side}_total"))
        for side in ("earlier", "newer")
    ]
    apart = F.try_divide("earlier_upto", "earlier_total") - F.try_divide("newer_upto", "newer_total")
    totals = [F.first(f"{side}_total").alias(f"{side}_total") for side in ("earlier", "newer")]
    of_numbers = upto[0].join(upto[1], ["name", "value"]).groupBy("name").agg(*totals, F.max(F.abs(apart)).alias("distance"))

    texts = _sides(rows, CATEGORICAL_FEATURES, F.lower("_pair.value"), "string")
    sums = texts.groupBy("name").agg(F.sum("earlier").alias("earlier_total"), F.sum("newer").alias("newer_total"))
    apart = F.try_divide("earlier", "earlier_total") - F.try_divide("newer", "newer_total")
    totals = [F.first(f"{side}_total").alias(f"{side}_total") for side in ("earlier", "newer")]
    of_texts = texts.join(sums, "name").groupBy("name").agg(*totals, (F.sum(F.abs(apart)) / 2).alias("distance"))

    names = observations.sparkSession.createDataFrame([(name,) for name in FEATURES], "name string")
    return names.join(of_numbers.union(of_texts), "name", "left").select(
        F.col("name").alias("feature"),
        F.coalesce("earlier_total", F.lit(0).cast("long")).alias("earlier_values"),
        F.coalesce("newer_total", F.lit(0).cast("long")).alias("recent_values"),
        "distance",
    )


def run_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance between the latest year's observations and all earlier ones, feature by feature."""
    return feature_drift(read_table(spark, base_dir, "crop_observations"))


def _number_drift_sql(feature: str) -> str:
    return f"""
SELECT '{feature}' AS feature, COUNT(*) FILTER (NOT recent) AS earlier_values, COUNT(*) FILTER (recent) AS recent_values,
       MAX(abs(e / NULLIF(te, 0) - r / NULLIF(tr, 0))) AS distance
FROM (SELECT recent, COUNT(*) FILTER (NOT recent) OVER w AS e, COUNT(*) FILTER (recent) OVER w AS r,
             COUNT(*) FILTER (NOT recent) OVER () AS te, COUNT(*) FILTER (recent) OVER () AS tr
      FROM o WHERE "{feature}" IS NOT NULL AND NOT isnan("{feature}") WINDOW w AS (ORDER BY "{feature}"))"""


def _text_drift_sql(feature: str) -> str:
    return f"""
SELECT '{feature}', CAST(SUM(e) AS BIGINT), CAST(SUM(r) AS BIGINT), SUM(abs(e / NULLIF(te, 0) - r / NULLIF(tr, 0))) / 2
FROM (SELECT *, SUM(e) OVER () AS te, SUM(r) OVER () AS tr FROM (
  SELECT lower("{feature}") AS v, COUNT(*) FILTER (NOT recent) AS e, COUNT(*) FILTER (recent) AS r
  FROM o WHERE "{feature}" IS NOT NULL GROUP BY 1))"""


FEATURE_DRIFT_SQL = (
    "WITH o AS (SELECT *, Crop_Year = MAX(Crop_Year) OVER () AS recent FROM crop_observations WHERE Crop_Year IS NOT NULL)"
    + "\nUNION ALL".join([*map(_number_drift_sql, NUMERIC_FEATURES), *map(_text_drift_sql, CATEGORICAL_FEATURES)])
)
