"""File sources and sinks, staging, configured batch and cleaning jobs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cropspark.plans import jobs
from cropspark.sources import files
from cropspark.sources.files import OBSERVATION_SCHEMA
from cropspark.sources.tables import read_table


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_json_lines_round_trip(spark, sf_dir, odd_dir, which):
    base = sf_dir if which == "sf" else odd_dir
    fact = read_table(spark, base, "fact_crop_yield")
    back = jobs.run_export_json_lines(spark, base)
    assert back.schema == fact.schema
    assert _multiset(back) == _multiset(fact)


def test_ingest_observations(spark, odd_dir, tmp_path):
    obs = read_table(spark, odd_dir, "crop_observations")
    staged = files.ingest_documents(spark, f"{odd_dir}/crop_observations.parquet", OBSERVATION_SCHEMA, str(tmp_path))
    assert "_id" not in staged.columns
    assert _multiset(staged) == _multiset(obs.drop("_id"))
    csv = files.read_csv(spark, str(tmp_path / "csv"), staged.schema)
    text = [f.name for f in staged.schema.fields if f.dataType.simpleString() == "string"]
    norm = staged.withColumns({c: F.when(F.col(c) == "", None).otherwise(F.col(c)) for c in text})
    assert _multiset(csv) == _multiset(norm)


def test_quarantine_unreadable_rows(spark):
    raw = spark.createDataFrame([("1", "2024"), ("x", "2025"), (None, None)], "N string, Crop_Year string")
    out = files.conform(raw, OBSERVATION_SCHEMA)
    assert out.rows.count() == 2 and out.quarantine.count() == 1


def test_csv_requires_known_format(spark, tmp_path):
    with pytest.raises(ValueError):
        files.read_files(spark, str(tmp_path), "xml")


def test_batch_job_matches_direct_plan(spark, sf_dir):
    out = jobs.run_batch_job(spark, sf_dir)
    fact = read_table(spark, sf_dir, "fact_crop_yield")
    want = fact.where(F.col("time_key").isNotNull()).join(read_table(spark, sf_dir, "dim_crop"), "crop_key").count()
    assert out.agg(F.sum("records")).first()[0] == want
    with pytest.raises(ValueError):
        jobs.apply_step(spark, fact, {"type": "explode"})
    with pytest.raises(ValueError):
        jobs.apply_step(spark, fact, {"type": "cache", "level": "SOMEWHERE"})


def test_etl_job(spark, sf_dir):
    out = jobs.run_etl_job(spark, sf_dir)
    obs = read_table(spark, sf_dir, "crop_observations")
    assert out.count() == obs.count()
    assert set(out.columns) >= {"temp_category", "rainfall_category", "yield_per_hectare"}
    # Band columns stay text and are not encoded or imputed.
    assert dict(out.dtypes)["temp_category"] == "string"
    assert dict(out.dtypes)["Crop"] in ("bigint", "double")
    assert out.where(F.col("N").isNull()).count() == 0
    with pytest.raises(ValueError):
        jobs.etl_transform(obs, ["polish"])


def test_json_lines_export_with_a_corrupt_line(spark, small_dir, tmp_path):
    obs = read_table(spark, small_dir, "crop_observations")
    folder = str(tmp_path / "export")
    files.write_files(obs, folder, "json", "overwrite")
    # A made-up broken document: text where a number belongs.
    (tmp_path / "export" / "extra.json").write_text('{"_id": "x1", "N": "lots", "Crop_Year": 2020}\n')
    staged = files.ingest_documents(spark, folder, OBSERVATION_SCHEMA, str(tmp_path / "out"), fmt="json")
    assert staged.count() == obs.count()
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantine.count() == 1
