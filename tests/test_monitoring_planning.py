"""Access review, reconciliation, drift, forecasts, recommendations, loads and heat episodes."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cropspark.operators.governance import access_review
from cropspark.plans import governance, loading, models, monitoring, planning
from cropspark.sources.tables import Star, read_table
from cropspark.streaming import episodes
from tests.conftest import assert_matches_sql, duck, rows_multiset

CASES = [
    (governance.run_access_review, governance.ACCESS_REVIEW_SQL),
    (monitoring.run_feature_drift, monitoring.FEATURE_DRIFT_SQL),
    (planning.run_forecast_production, planning.FORECAST_PRODUCTION_SQL),
    (episodes.run_stream_heat_episodes, episodes.STREAM_HEAT_EPISODES_SQL),
]


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), base, sql)


def test_both_sides_are_reconciled(spark, base):
    found = monitoring.run_reconcile_warehouse(spark, base).collect()
    want = duck(base).sql(monitoring.RECONCILE_WAREHOUSE_SQL).fetchall()
    # Differences of large sums are compared as amounts, not by their leading digits.
    assert rows_multiset((*row[:7], round(row[7], 3) + 0.0) for row in found) == rows_multiset((*row[:7], round(row[7], 3) + 0.0) for row in want)
    assert sum(row.harvests for row in found) == read_table(spark, base, "fact_crop_yield").count()
    assert sum(row.documents for row in found) == read_table(spark, base, "crop_observations").count()


def test_an_analyst_who_only_reads_does_not_need_to_export(spark):
    at = dt.datetime(2024, 5, 1)
    requests = spark.createDataFrame(
        [("1", "ann", "read", at), ("2", "ann", "write", at), ("3", None, "read", at)],
        "request_id string, user_id string, permission string, requested_at timestamp",
    )
    users = spark.createDataFrame([("ann", "analyst", None), ("bob", None, None)], "user_id string, role string, revoked_at timestamp")
    found = {row.user_id: row for row in access_review(spark, requests, users).collect()}
    assert found["ann"].unused_permissions == ["export"] and found["bob"].unused_permissions == []
    assert {name: (row.allowed_requests, row.denied_requests) for name, row in found.items()} == {"ann": (1, 1), "bob": (0, 0), None: (0, 1)}


def _observed(spark, rows):
    columns = {name: F.lit(None).cast("double") for name in monitoring.NUMERIC_FEATURES if name != "N"}
    return spark.createDataFrame(rows, "Crop_Year int, N double, State_Name string, Crop_Type string, Crop string").withColumns(columns)


def test_drift_is_between_no_and_full_difference(spark):
    rows = [(2020, 1.0, "A", "x", None), (2021, 2.0, "a", "x", None), (2022, 2.0, "a", "y", "rice"), (2022, 3.0, "A", "y", "rice")]
    found = {row.feature: row for row in monitoring.feature_drift(_observed(spark, rows)).collect()}
    assert {name: found[name].distance for name in ("N", "State_Name", "Crop_Type", "Crop", "P")} == {
        "N": 0.5, "State_Name": 0, "Crop_Type": 1, "Crop": None, "P": None,
    }
    assert (found["Crop"].earlier_values, found["Crop"].recent_values) == (0, 2)
    assert monitoring.feature_drift(_observed(spark, [])).where("earlier_values = 0 and distance is null").count() == 10


def test_a_line_is_continued(spark):
    totals = [("rice", 2020, 10), ("rice", 2021, 20), ("rice", 2023, 40), ("rice", 2022, None), ("maize", 2021, 5)]
    rows = [("goa", crop, year, None if tons is None else Decimal(tons)) for crop, year, tons in totals]
    summary = spark.createDataFrame(rows, "state_name string, crop_name string, year int, total_production decimal(20,2)")
    found = {row.crop_name: row[2:] for row in planning.forecast_production(summary).collect()}
    assert found == {"rice": (3, 2024, 50.0), "maize": (1, 2024, None)}
    assert planning.forecast_production(summary.limit(0)).collect() == []


def test_no_other_crop_attains_more(spark, small_dir):
    vocab, crop = models.vocabularies(spark, small_dir), read_table(spark, small_dir, "dim_crop")
    rows = models.observations(spark, small_dir)
    usable, _ = models.fx.usable_rows(rows, vocab)
    model = models.models.fit_model("decision_tree", models.fx.fit_preparation(usable, vocab), usable)
    assert isinstance(model, PipelineModel)
    found = {row._id: row for row in planning.recommend_crops(model, rows, crop, vocab).collect()}
    best = {}
    for _, name, expected in planning.candidate_crops(crop, vocab)[::-1]:
        for row in model.transform(rows.where("Area_in_hectares > 0").withColumn("Crop", F.lit(name))).collect():
            attained = row.prediction / row.Area_in_hectares / expected
            if row._id in found and attained >= best.get(row._id, (float("-inf"),))[0]:
                best[row._id] = (attained, name)
    assert found and {key: row.recommended_crop for key, row in found.items()} == {key: name for key, (_, name) in best.items()}
    assert all(row.attainment == pytest.approx(best[key][0]) for key, row in found.items())


def test_one_crop_of_each_field_goes_on():
    """Also where a field's rows are dealt over two batches; of equal crops the first stays."""
    columns = {"_id": ["a", "a", "a", "b", None, None], "place": [0, 1, 2, 0, 0, 1], "predicted_yield": [1.0, 2, 2, 3, 4, 5], "attainment": [1.0, 2, 2, 3, 4, 5]}
    batch = pa.RecordBatch.from_pydict(columns)
    first, second, empty = planning._best_in_turn([batch, batch.slice(2), batch.slice(6)])
    assert first.column("place").to_pylist()[:2] == [1, 0] and second.column("place").to_pylist()[:2] == [2, 0]
    assert empty.num_rows == 0


def test_documents_are_loaded_once(spark, base, tmp_path):
    root, star, docs = str(tmp_path), Star.load(spark, base), read_table(spark, base, "crop_observations")
    loading.open_warehouse(star, root)
    first = loading.append_observations(docs.where("Crop_Year < 2015"), root).count()
    loaded = loading.append_observations(docs, root)
    rows = loaded.collect()
    assert 0 < first < len(rows) == docs.count()
    facts = loading.stored_table(spark, root, "fact_crop_yield")
    assert facts.count() == star.fact.count() + len(rows)
    assert facts.join(star.fact.select("yield_id"), "yield_id", "left_semi").exceptAll(star.fact).isEmpty()
    assert len({row.yield_id for row in rows}) == len(rows)
    again = loading.append_observations(docs, root)
    assert again.count() == len(rows) and loading.stored_table(spark, root, "fact_crop_yield").count() == facts.count()


def test_new_names_get_one_key_each(spark, base):
    columns = duck(base).sql(loading.APPENDED_OBSERVATIONS_SQL).columns
    loaded = loading.run_append_observations(spark, base)
    known = loaded.withColumn("crop_key", F.when(~F.col("new_crop"), F.col("crop_key")))
    known = known.withColumn("region_key", F.when(~F.col("new_region"), F.col("region_key"))).select(*columns)
    assert_matches_sql(known, base, loading.APPENDED_OBSERVATIONS_SQL)
    star = Star.load(spark, base)
    for field, key, new, dim in (("Crop", "crop_key", "new_crop", star.crop), ("District_Name", "region_key", "new_region", star.region)):
        added = loaded.where(new).join(read_table(spark, base, "crop_observations"), "_id")
        names = added.select(key, F.lower(F.trim(field)), *([F.lower(F.trim("State_Name"))] if field != "Crop" else [])).distinct()
        assert names.count() == names.select(key).distinct().count() == names.drop(key).distinct().count()
        assert added.join(dim.select(key).union(star.fact.select(key)), key, "left_semi").isEmpty()
