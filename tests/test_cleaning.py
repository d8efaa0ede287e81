"""Cleaning and quality operators: SQL statements, edge cases and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cropspark.operators import cleaning, quality
from cropspark.operators.ranking import exact_quantiles
from cropspark.plans import cleaning as jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.run_impute_median_mode, jobs.IMPUTE_MEDIAN_MODE_SQL),
    (jobs.run_minmax_scale, jobs.MINMAX_SCALE_SQL),
    (jobs.run_derive_features, jobs.DERIVE_FEATURES_SQL),
    (jobs.run_derive_features_open, jobs.DERIVE_FEATURES_OPEN_SQL),
    (jobs.run_label_encode, jobs.LABEL_ENCODE_SQL),
    (jobs.run_clip_outliers, jobs.CLIP_OUTLIERS_SQL),
    (jobs.run_validity, jobs.VALIDITY_SQL),
    (jobs.run_uniqueness, jobs.UNIQUENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, base), base, sql)


def test_median_and_mode_examples(spark):
    df = spark.createDataFrame(
        [(1.0, "b", None), (2.0, "a", None), (3.0, "b", None), (10.0, "a", None), (None, None, None)],
        "x double, s string, t string",
    )
    out = cleaning.impute_median_mode(df, ["x"], ["s", "t"]).collect()
    assert out[-1].x == 2.5 and out[-1].s == "a" and out[-1].t == "Unknown"


def test_quantiles_match_numpy_on_many_partitions(spark):
    import numpy as np

    values = [float(v) for v in np.random.default_rng(7).integers(0, 50, 997)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(13)
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    assert got == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])))


def test_approx_fill_keeps_type_and_uses_unknown(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (10, "b"), (None, None)], "x int, s string")
    out = cleaning.fill_nulls_approx(df, ["x"], ["s"]).collect()
    assert dict(cleaning.fill_nulls_approx(df, ["x"], ["s"]).dtypes)["x"] == "int"
    assert out[-1].x in (2, 3) and out[-1].s == "Unknown" and out[1].s == "Unknown"


def test_approx_fill_rank_band(spark, sf_dir):
    out = jobs.run_fill_nulls_approx(spark, sf_dir)
    obs = jobs.observations(spark, sf_dir)
    for c in ["N", "Production_in_tons"]:
        values = sorted(r[0] for r in obs.select(c).where(F.col(c).isNotNull()).collect())
        n = len(values)
        nulls = obs.where(F.col(c).isNull()).select("_id")
        fills = {r[0] for r in out.join(nulls, "_id").select(c).collect()}
        assert len(fills) <= 1
        for v in fills:
            ranks = [i for i, x in enumerate(values) if x == v]
            assert any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)


def test_minmax_examples(spark):
    df = spark.createDataFrame([(2.0, 7.0), (4.0, 7.0), (6.0, None), (None, 7.0)], "x double, y double")
    rows = cleaning.minmax_scale(df).collect()
    assert [r.x for r in rows] == [0.0, 0.5, 1.0, None]
    assert [r.y for r in rows] == [0.0, 0.0, None, 0.0]


def test_band_edges(spark):
    temps = [0.0, 15.0, 25.0, 35.0, 50.0, 51.0, None]
    df = spark.createDataFrame([(t, t * 10 if t is not None else None) for t in temps], "temperature double, rainfall double")
    right = [r.temp_category for r in cleaning.derive_features(df).collect()]
    assert right == [None, "Cold", "Moderate", "Warm", "Hot", None, None]
    openb = [r.temp_category for r in cleaning.derive_features_open(df).collect()]
    assert openb == ["Cold", "Moderate", "Warm", "Hot", "Hot", "Hot", "Hot"]
    rain = spark.createDataFrame([(v,) for v in [0.0, 50.0, 100.0, 200.0, 500.0, 501.0]], "rainfall double")
    assert [r.rainfall_category for r in cleaning.derive_features(rain).collect()] == [
        None, "Low", "Medium", "High", "Very High", None]
    ratio = spark.createDataFrame([(10.0, 4.0), (10.0, 0.0)], "production double, area double")
    assert [r.yield_per_hectare for r in cleaning.derive_features(ratio).collect()] == [2.5, None]


def test_label_encode_example(spark):
    df = spark.createDataFrame([(1, "rice"), (2, "maize"), (3, None), (4, "wheat")], "id int, c string")
    rows = sorted(cleaning.label_encode(df, ["c"]).collect())
    assert [r.c for r in rows] == [2, 0, 1, 3]


def test_clip_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert [r.x for r in cleaning.clip_outliers(df).collect()] == [1.0, 2.0, 3.0, 9.25, None]


def test_quality_examples(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "x int, s string")
    row = quality.completeness(df).first()
    assert (row.total_cells, row.missing_cells, row.completeness_percent) == (6, 1, 83.33)
    u = quality.uniqueness(spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string"), "k").first()
    assert (u.total, u.unique, u.duplicate_count, u.uniqueness_percent) == (4, 2, 2, 50.0)
    with pytest.raises(ValueError):
        quality.uniqueness(df, "nope")


def test_policy_tolerance(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int")
    strict = {"p": quality.Policy("p", required_columns=["x", "y"], null_tolerance={"x": 24.0, "z": 1.0})}
    lenient = {"p": quality.Policy("p", null_tolerance={"x": 25.0})}
    rows = {(r.rule, r.column_name): r.passed for r in quality.policy_validation(spark, df, strict, "p").collect()}
    assert rows == {("required_columns", "x"): True, ("required_columns", "y"): False, ("null_tolerance", "x"): False}
    assert [r.passed for r in quality.policy_validation(spark, df, lenient, "p").collect()] == [True]
    (unknown,) = quality.policy_validation(spark, df, lenient, "nope").collect()
    assert unknown.rule == "policy" and unknown.passed is False


def test_report_on_observations(spark, sf_dir):
    row = jobs.run_quality_report(spark, sf_dir).first()
    obs = jobs.observations(spark, sf_dir)
    assert row.row_count == obs.count() and row.column_count == 17
    assert row.total_cells == row.row_count * 17
    comp = jobs.run_completeness(spark, sf_dir).first()
    assert comp.missing_cells == row.missing_cells
    checks = jobs.run_policy_validation(spark, sf_dir).collect()
    assert {(r.rule, r.column_name) for r in checks} >= {("required_columns", "soil_type")}
    assert not [r for r in checks if r.column_name == "soil_type" and r.rule == "null_tolerance"]


def test_completeness_and_report_equal_pandas(spark, odd_dir):
    obs = jobs.observations(spark, odd_dir)
    pdf = obs.toPandas()
    missing = int(pdf.isna().sum().sum())
    total = pdf.shape[0] * pdf.shape[1]
    comp = jobs.run_completeness(spark, odd_dir).first()
    assert (comp.total_cells, comp.missing_cells) == (total, missing)
    assert comp.completeness_percent == round(100 * (1 - missing / total), 2)
    rep = jobs.run_quality_report(spark, odd_dir).first()
    assert rep.columns == list(pdf.columns) and rep.row_count == len(pdf)
    assert rep.negative_production == int((pdf["Production_in_tons"] < 0).sum())
    assert rep.negative_area == int((pdf["Area_in_hectares"] < 0).sum())
    checks = {(r.rule, r.column_name): r for r in jobs.run_policy_validation(spark, odd_dir).collect()}
    for col, tol in jobs.OBSERVATION_POLICY.null_tolerance.items():
        if col in pdf.columns:
            pct = 100 * pdf[col].isna().sum() / len(pdf)
            assert checks[("null_tolerance", col)].null_percent == pytest.approx(pct)
            assert checks[("null_tolerance", col)].passed == (pct <= tol)
