"""Production-model jobs: split, prepare, fit, compare, save, and score tables and streams."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cropspark.functions.numeric import half_even
from cropspark.ml import features as fx
from cropspark.ml import models
from cropspark.session import checkpoint_root, work_dir
from cropspark.sources.files import OBSERVATION_SCHEMA
from cropspark.sources.tables import read_table
from cropspark.streaming.jobs import start_stream
from cropspark.streaming.sources import stream_table

AREA = "Area_in_hectares"
YEAR = "Crop_Year"


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crop_observations")


def vocabularies(spark: SparkSession, base_dir: str) -> fx.Vocabularies:
    return fx.vocabularies_from_dimensions(read_table(spark, base_dir, "dim_region"), read_table(spark, base_dir, "dim_crop"))


def _store_counted(spark: SparkSession, rows: DataFrame, left_out: Column, root: str) -> DataFrame:
    """Write ``rows`` and, counted in the same pass, how many of them ``left_out`` holds for."""
    counts = Observation()
    seen = [F.count(F.lit(1)).alias("total_rows"), F.count_if(left_out).alias("left_out_rows")]
    rows.observe(counts, *seen).write.parquet(f"{root}/rows")
    found = (counts.get["total_rows"], counts.get["left_out_rows"])
    spark.createDataFrame([found], "total_rows long, left_out_rows long").write.parquet(f"{root}/counts")
    return spark.read.parquet(f"{root}/rows")


# --- split and preparation steps --------------------------------------------

def run_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation's side of the seeded 70/30 split, written partitioned by side."""
    out = work_dir(spark, "split")
    fx.train_test_split(observations(spark, base_dir)).write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("_id", "split")


def run_feature_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features with nulls filled from the training rows."""
    obs = fx.train_test_split(observations(spark, base_dir))
    prep = fx.fit_preparation(obs.where(F.col("split") == "train"), vocabularies(spark, base_dir))
    return fx.impute_only(obs, prep).select("_id", "split", *fx.NUMERIC_FEATURES, *fx.CATEGORICAL_FEATURES)


def run_ordinal_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """State, season and crop as positions in the fixed vocabularies.

    Rows with a null or unknown category are counted in the table ``counts`` beside the result.
    """
    encoded = fx.ordinal_encode(observations(spark, base_dir), vocabularies(spark, base_dir))
    codes = encoded.select("_id", *fx.CATEGORICAL_FEATURES)
    return _store_counted(spark, codes, _unencodable(), work_dir(spark, "ordinal_codes"))


def _unencodable() -> Column:
    return F.col("State_Name").isNull() | F.col("Crop_Type").isNull() | F.col("Crop").isNull()


ORDINAL_ENCODE_SQL = """
WITH s AS (SELECT list(n ORDER BY n) AS v FROM (SELECT DISTINCT lower(state_name) AS n FROM dim_region
                                                 WHERE state_name IS NOT NULL)),
c AS (SELECT list(n ORDER BY k, n) AS v FROM (SELECT lower(trim(crop_name)) AS n, MIN(crop_key) AS k
                                               FROM dim_crop WHERE crop_name IS NOT NULL GROUP BY 1))
SELECT o._id,
       CAST(list_position(s.v, lower(o.State_Name)) - 1 AS INTEGER) AS State_Name,
       CAST(list_position(['kharif', 'rabi', 'whole year', 'summer'], lower(o.Crop_Type)) - 1 AS INTEGER)
         AS Crop_Type,
       CAST(list_position(c.v, lower(o.Crop)) - 1 AS INTEGER) AS Crop
FROM crop_observations o, s, c
"""


def run_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric model features scaled by training mean and population deviation."""
    obs = fx.train_test_split(observations(spark, base_dir))
    scaled = fx.standardize(obs, obs.where(F.col("split") == "train"))
    return scaled.select("_id", "split", *fx.NUMERIC_FEATURES)


@dataclass
class Prepared:
    rows: DataFrame
    quarantine: DataFrame
    prep: fx.Preparation


def prepare(spark: SparkSession, base_dir: str, fit_on: str | None = "train") -> Prepared:
    """Usable rows with their split, and the preparation fitted on ``fit_on`` rows (all when None)."""
    vocab = vocabularies(spark, base_dir)
    obs = fx.train_test_split(observations(spark, base_dir))
    usable, quarantine = fx.usable_rows(obs, vocab)
    fit_rows = usable if fit_on is None else usable.where(F.col("split") == fit_on)
    return Prepared(usable, quarantine, fx.fit_preparation(fit_rows, vocab))


def feature_table(prepared: Prepared) -> DataFrame:
    transformer, assembler = prepared.prep.stages()
    vectors = assembler.transform(transformer.transform(prepared.rows))
    return vectors.select(
        "_id", "split", vector_to_array("features").alias("features"), F.col(fx.LABEL).cast("double").alias("label")
    )


def run_prepare_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows as ten prepared features and a label; saves the preparation."""
    prepared = prepare(spark, base_dir)
    root = work_dir(spark, "prepared_features")
    PipelineModel(stages=prepared.prep.stages()).write().overwrite().save(f"{root}/preparation")
    prepared.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    return feature_table(prepared)


# --- single models fitted on all usable rows --------------------------------

def _coefficients(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepared = prepare(spark, base_dir, fit_on=None)
    model = models.fit_model(name, prepared.prep, prepared.rows)
    return spark.createDataFrame(models.coefficients(model, fx.FEATURES), "term string, coefficient double")


def run_linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients on all usable rows."""
    return _coefficients(spark, base_dir, "linear_regression")


def run_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge coefficients (strength one) on all usable rows."""
    return _coefficients(spark, base_dir, "ridge")


def run_lasso(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasso coefficients (strength one) on all usable rows."""
    return _coefficients(spark, base_dir, "lasso")


def run_elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net coefficients (strength one, equal mix) on all usable rows."""
    return _coefficients(spark, base_dir, "elastic_net")


def _tree_predictions(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepared = prepare(spark, base_dir, fit_on=None)
    model = models.fit_model(name, prepared.prep, prepared.rows)
    return model.transform(prepared.rows).select("_id", "prediction")


def run_decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression-tree predictions for every usable row."""
    return _tree_predictions(spark, base_dir, "decision_tree")


def run_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hundred-tree forest predictions for every usable row."""
    return _tree_predictions(spark, base_dir, "random_forest")


# --- comparison and the training job ----------------------------------------

@dataclass
class Training:
    report: DataFrame
    best: str
    model_path: str


def training_job(spark: SparkSession, base_dir: str, root: str, trees: models.TreeSettings = models.TreeSettings()) -> Training:
    """Quarantine, split, fit preparation on train rows, fit six models, report, save the best.

    Writes ``quarantine``, ``split`` (partitioned by side), ``report`` and
    ``model`` (one PipelineModel: preparation and regressor) under ``root``.
    """
    prepared = prepare(spark, base_dir)
    prepared.quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    prepared.rows.write.mode("overwrite").partitionBy("split").parquet(f"{root}/split")
    rows = spark.read.parquet(f"{root}/split")
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    report, fitted = models.model_report(spark, prepared.prep, train, test, trees)
    best = models.best_of(report)
    fitted[best].write().overwrite().save(f"{root}/model")
    report = report.withColumn("is_best", F.col("model_name") == F.lit(best))
    report.write.mode("overwrite").parquet(f"{root}/report")
    return Training(spark.read.parquet(f"{root}/report"), best, f"{root}/model")


def _latest_pointer(spark: SparkSession, base_dir: str) -> str:
    """Where the path of the latest training run for these tables is recorded."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cropspark/latest-production-model-{tag}"


def record_latest(spark: SparkSession, base_dir: str, root: str) -> None:
    spark.createDataFrame([(root,)], "value string").coalesce(1).write.mode("overwrite").text(
        _latest_pointer(spark, base_dir)
    )


def latest_training(spark: SparkSession, base_dir: str) -> str | None:
    """The output folder of the latest training run on these tables, if any."""
    try:
        row = spark.read.text(_latest_pointer(spark, base_dir)).first()
    except Exception as err:  # no run recorded yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None
    return None if row is None else row[0]


def train_and_record(spark: SparkSession, base_dir: str) -> str:
    root = work_dir(spark, "production_model")
    training_job(spark, base_dir, root)
    record_latest(spark, base_dir, root)
    return root


def trained_root(spark: SparkSession, base_dir: str) -> str:
    """The latest saved training run for these tables, training one first if there is none."""
    return latest_training(spark, base_dir) or train_and_record(spark, base_dir)


def run_training_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{train_and_record(spark, base_dir)}/report")


def run_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_training_job(spark, base_dir).select("model_name", "r2")


def run_best_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winner of the latest training run, read from its report: nothing is refitted."""
    report = spark.read.parquet(f"{trained_root(spark, base_dir)}/report")
    return report.where("is_best").select("model_name", "r2")


# --- testing on coming years ---------------------------------------------------

def _tested_year(rows: DataFrame, year: int, vocab: fx.Vocabularies) -> tuple:
    """Fit on the rows before ``year`` and compare predictions for its rows with what was harvested."""
    train, test = rows.where(F.col(YEAR) < year), rows.where(F.col(YEAR) == year)
    prep = fx.fit_preparation(train, vocab)
    scored = models.fit_model("linear_regression", prep, train).transform(test.withColumn("label", F.col(fx.LABEL).cast("double")))
    missed = F.col("label") - F.col("prediction")
    found = scored.agg(
        F.sum(missed * missed).alias("squared_error"),
        (F.var_pop("label") * F.count("*")).alias("squared_deviation"),
        (F.min("label") < F.max("label")).alias("varies"),
        F.avg(F.abs(missed)).alias("mean_absolute_error"),
    ).first()
    r2 = 1 - found.squared_error / found.squared_deviation if found.varies else None
    return r2, found.mean_absolute_error


def backtest(rows: DataFrame, vocab: fx.Vocabularies, least_rows: int = 100, parallel: int = 4) -> DataFrame:
    """How well each year's production is predicted by a least-squares model of all earlier years.

    Medians, modes, scales and coefficients all come from earlier rows only. A year is tested
    if at least ``least_rows`` rows come before it. Years do not depend on each other, so
    ``parallel`` of them are worked on at once.
    """
    years = rows.groupBy(YEAR).count().orderBy(YEAR).collect()
    earlier = list(accumulate((row["count"] for row in years), initial=0))
    tested = [(row[YEAR], before, row["count"]) for row, before in zip(years, earlier) if before >= least_rows]
    with ThreadPoolExecutor(parallel) as threads:
        scores = list(threads.map(lambda year: _tested_year(rows, year[0], vocab), tested))
    schema = "crop_year int, train_rows long, test_rows long, r2 double, mean_absolute_error double"
    return rows.sparkSession.createDataFrame([(*year, *score) for year, score in zip(tested, scores)], schema)


def run_backtest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production model's error in every harvest year, trained on the years before it."""
    vocab, path = vocabularies(spark, base_dir), work_dir(spark, "backtest")
    usable, _ = fx.usable_rows(observations(spark, base_dir).where(F.col(YEAR).isNotNull()), vocab)
    # Read once for every tested year, so only with the columns that the model needs.
    usable.select(YEAR, fx.LABEL, *fx.FEATURES).write.parquet(path)
    return backtest(spark.read.parquet(path), vocab)


# --- scoring ---------------------------------------------------------------

def rounded_form(prediction: str, area: str) -> tuple:
    """Production rounded half to even to 2 places, then yield from that rounded value."""
    production = half_even(F.col(prediction), 2)
    yield_ = half_even(F.try_divide(production, F.col(area).cast("double")), 2)
    return production, yield_


def score(model: PipelineModel, rows: DataFrame, vocab: fx.Vocabularies) -> DataFrame:
    """Predicted production and yield per row; rows with unknown categories get nulls."""
    ok = fx.encodable(rows, vocab)
    scored = model.transform(rows.withColumn("_scorable", ok))
    raw = F.when(F.col("_scorable") & ~F.isnan("prediction"), F.col("prediction"))
    production, yield_ = rounded_form("_p", AREA)
    return scored.withColumn("_p", raw).select(
        "_id", production.alias("predicted_production"), yield_.alias("predicted_yield")
    )


def unscorable_rows(rows: DataFrame, vocab: fx.Vocabularies) -> int:
    """Rows that cannot be scored because a category is outside the vocabularies."""
    return rows.where(~fx.encodable(rows, vocab)).count()


def predict_production(spark: SparkSession, base_dir: str, model_path: str, root: str) -> DataFrame:
    """Score the observations with the model saved at ``model_path``; fails if there is none.

    Writes the predictions to ``rows`` under ``root`` and to ``counts`` how many rows could not be scored.
    """
    model = PipelineModel.load(model_path)
    scored = score(model, observations(spark, base_dir), vocabularies(spark, base_dir))
    return _store_counted(spark, scored, F.col("predicted_production").isNull(), root)


def run_predict_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the observations with the latest saved model, training one only where none was ever saved."""
    model_path = f"{trained_root(spark, base_dir)}/model"
    return predict_production(spark, base_dir, model_path, work_dir(spark, "predictions"))


def run_stream_score_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score observation files as they land, with the model loaded once for the query."""
    root = work_dir(spark, "production_scoring")
    model = PipelineModel.load(f"{trained_root(spark, base_dir)}/model")
    stream = stream_table(spark, base_dir, "crop_observations", OBSERVATION_SCHEMA)
    scored = score(model, stream, vocabularies(spark, base_dir))
    start_stream(scored, "parquet", f"{root}/_checkpoint", f"{root}/rows").awaitTermination()
    return spark.read.parquet(f"{root}/rows")


def predict_yield(df: DataFrame, prediction: str, area: str = AREA) -> DataFrame:
    """Shown figures for a production prediction and an area."""
    production, yield_ = rounded_form(prediction, area)
    return df.select("_id", production.alias("production"), yield_.alias("yield_per_hectare"))
