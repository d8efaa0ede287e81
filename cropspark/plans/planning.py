"""Looking ahead: next year's production, and the crop that suits a field best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.ml import features as fx
from cropspark.plans.models import AREA, observations, trained_root, vocabularies
from cropspark.plans.warehouse import YIELD_SUMMARY_SQL, yield_summary
from cropspark.session import work_dir
from cropspark.sources.tables import Star, read_table

# --- production forecast ---------------------------------------------------------


def forecast_production(summary: DataFrame) -> DataFrame:
    """Next year's production of each crop in each state, on the straight line through its yearly totals.

    ``summary`` is a stored yield summary. Years are counted from the forecast year, where the
    line's value is then its intercept. Its sums are exact decimals, so the forecast does not
    depend on the order of rows.
    """
    latest = summary.agg(F.max("year")).first()[0]
    forecast_year = F.lit(None if latest is None else latest + 1).cast("int")
    known = F.col("total_production").isNotNull() & F.col("year").isNotNull()
    x = F.when(known, (F.col("year") - forecast_year).cast("long"))
    y = F.when(known, F.col("total_production"))
    sums = summary.groupBy("state_name", "crop_name").agg(
        F.count(x).alias("years"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(y).alias("y"), F.sum(x.cast("int") * y).alias("xy")
    )
    value = (F.col("y") * F.col("xx") - F.col("x") * F.col("xy")).cast("double")
    line = F.try_divide(value, (F.col("years") * F.col("xx") - F.col("x") * F.col("x")).cast("double"))
    return sums.select("state_name", "crop_name", "years", forecast_year.alias("forecast_year"), F.when(F.col("years") > 1, line).alias("forecast_tons"))


def run_forecast_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the yearly totals and continue each pair's line by one year."""
    path = work_dir(spark, "yearly_totals")
    yield_summary(Star.load(spark, base_dir)).write.parquet(path)
    return forecast_production(spark.read.parquet(path))


FORECAST_PRODUCTION_SQL = f"""
WITH s AS (SELECT *, MAX(year) OVER () + 1 AS forecast_year FROM ({YIELD_SUMMARY_SQL})),
p AS (
  SELECT state_name, crop_name, forecast_year, year - forecast_year AS x, CAST(total_production * 100 AS HUGEINT) AS y,
         total_production IS NOT NULL AS known
  FROM s)
SELECT state_name, crop_name, COUNT(*) FILTER (known) AS years, CAST(MAX(forecast_year) AS INTEGER) AS forecast_year,
       CASE WHEN COUNT(*) FILTER (known) > 1 THEN
         CAST(SUM(y) * SUM(x * x) FILTER (known) - SUM(x) FILTER (known) * SUM(x * y) AS DOUBLE) / 100
         / CAST(COUNT(*) FILTER (known) * SUM(x * x) FILTER (known) - SUM(x) FILTER (known) * SUM(x) FILTER (known) AS DOUBLE)
       END AS forecast_tons
FROM p GROUP BY state_name, crop_name
"""


# --- crop recommendation ------------------------------------------------------------


def candidate_crops(crop: DataFrame, vocab: fx.Vocabularies) -> list[tuple[int, str, float]]:
    """Position, name and expected yield of the crops that the model knows and that have an expected yield.

    One row for each crop name of the fixed vocabulary reaches the driver.
    """
    named = crop.groupBy(F.lower(F.trim("crop_name")).alias("name")).agg(F.max("expected_yield_per_hectare").cast("double").alias("expected"))
    expected = {row["name"]: row["expected"] for row in named.where("expected > 0").collect()}
    return [(place, name, expected[name]) for place, name in enumerate(vocab.crops) if name in expected]


def _best_in_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of neighbouring rows (_id, place, predicted_yield, attainment) of one field, the best."""
    for batch in batches:
        keys = batch.column(0)
        begins = pc.fill_null(pc.not_equal(keys[1:], keys[: max(len(keys) - 1, 0)]), True)
        fields = np.concatenate([np.zeros(min(len(keys), 1), int), np.cumsum(begins.to_numpy(zero_copy_only=False))])
        place, attainment = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("place", "attainment"))
        order = np.lexsort((place, -attainment, fields))
        yield batch.take(pa.array(order[np.unique(fields[order], return_index=True)[1]]))


def recommend_crops(model: PipelineModel, fields: DataFrame, crop: DataFrame, vocab: fx.Vocabularies) -> DataFrame:
    """For each field the crop whose predicted yield is highest, measured by what that crop normally yields.

    Every field is scored with every candidate in place of its own crop. A field's candidates
    follow each other in one task, which passes on only the best of them before anything is
    sorted or shuffled.
    """
    schema = "array<struct<place: int, name: string, expected: double>>"
    crops = F.array(*[F.struct(*map(F.lit, candidate)) for candidate in candidate_crops(crop, vocab)]).cast(schema)
    fields = fields.withColumn("Crop", F.lit(None).cast("string"))
    fields = fields.where((F.col(AREA) > 0) & ~F.isnan(AREA) & fx.encodable(fields, vocab)).select("_id", *fx.FEATURES)
    planted = fields.select("*", F.posexplode(crops).alias("place", "_crop")).withColumn("Crop", F.col("_crop.name"))
    predicted = F.col("prediction") / F.col(AREA)
    scored = model.transform(planted).where(~F.isnan("prediction"))
    scored = scored.select("_id", "place", predicted.alias("predicted_yield"), (predicted / F.col("_crop.expected")).alias("attainment"))
    leading = scored.mapInArrow(_best_in_turn, scored.schema)
    choice = F.struct("attainment", (-F.col("place")).alias("place"), "predicted_yield")
    best = leading.groupBy("_id").agg(F.max(choice).alias("best")).withColumn("_crop", crops[-F.col("best.place")])
    return best.select(
        "_id", F.col("_crop.name").alias("recommended_crop"), "best.predicted_yield", F.col("_crop.expected").alias("expected_yield"), "best.attainment"
    )


def run_recommend_crops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best crop for every observed field, by the latest saved production model."""
    model = PipelineModel.load(f"{trained_root(spark, base_dir)}/model")
    return recommend_crops(model, observations(spark, base_dir), read_table(spark, base_dir, "dim_crop"), vocabularies(spark, base_dir))
