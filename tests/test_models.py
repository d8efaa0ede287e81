"""Production model: split, preparation, penalized fits against direct solutions, scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropspark.ml import features as fx
from cropspark.plans import models as jobs
from cropspark.sources.tables import read_table


@pytest.fixture(scope="module")
def prepared_all(spark, sf_dir):
    prepared = jobs.prepare(spark, sf_dir, fit_on=None)
    rows = jobs.feature_table(prepared).collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    return prepared, X, y


def _coordinate_descent(X, y, l1, l2, iters=50000):
    n = len(y)
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        old = w.copy()
        for j in range(X.shape[1]):
            r = yc - Xc @ w + Xc[:, j] * w[j]
            rho, z = Xc[:, j] @ r / n, Xc[:, j] @ Xc[:, j] / n
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / (z + l2)
        if np.max(np.abs(w - old)) < 1e-12:
            break
    return np.append(w, ym - xm @ w)


def _direct(name, X, y):
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    if name == "linear_regression":
        w = np.linalg.lstsq(Xc, yc, rcond=None)[0]
    elif name == "ridge":
        w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ yc)
    elif name == "lasso":
        return _coordinate_descent(X, y, 1.0, 0.0)
    else:
        return _coordinate_descent(X, y, 0.5, 0.5)
    return np.append(w, ym - xm @ w)


def test_features_are_standardized_on_fit_rows(prepared_all):
    _, X, _ = prepared_all
    assert np.allclose(X.mean(0), 0, atol=1e-9)
    assert np.allclose(X.std(0), 1, atol=1e-9)


def test_split_is_stable_and_near_seventy_percent(spark, sf_dir):
    obs = jobs.observations(spark, sf_dir)
    a = fx.train_test_split(obs).select("_id", "split")
    b = fx.train_test_split(obs.repartition(7).orderBy(F.rand(3))).select("_id", "split")
    assert a.exceptAll(b).count() == 0
    n = obs.count()
    share = a.where(F.col("split") == "train").count() / n
    assert abs(share - 0.7) <= max(0.01, 4.5 / np.sqrt(n))


def test_impute_encode_standardize_examples(spark):
    rows = [("a", "train", 1.0, "Rice", "KHARIF"), ("b", "train", 3.0, None, None),
            ("c", "test", None, "rice", "rabi"), ("d", "train", None, "Wheat", "summer")]
    df = spark.createDataFrame(rows, "_id string, split string, N double, Crop string, Crop_Type string")
    for c in ["P", "K", "pH", "rainfall", "temperature", "Area_in_hectares"]:
        df = df.withColumn(c, F.lit(1.0))
    df = df.withColumn("State_Name", F.lit("x"))
    vocab = fx.Vocabularies(["x"], list(fx.SEASONS), ["rice", "wheat"])
    prep = fx.fit_preparation(df.where(F.col("split") == "train"), vocab)
    assert prep.medians["N"] == 2.0 and prep.modes["Crop"] == "rice"
    filled = {r._id: r for r in fx.impute_only(df, prep).collect()}
    assert filled["c"].N == 2.0 and filled["b"].Crop == "rice" and filled["a"].Crop_Type == "kharif"
    enc = {r._id: (r.Crop, r.Crop_Type) for r in fx.ordinal_encode(df, vocab).collect()}
    assert enc["a"] == (0, 0) and enc["d"] == (1, 3) and enc["b"] == (None, None)
    scaled = fx.standardize(spark.createDataFrame([(1.0,), (3.0,)], "N double"),
                            spark.createDataFrame([(1.0,), (3.0,)], "N double"), ["N"])
    assert [r.N for r in scaled.collect()] == [-1.0, 1.0]


def test_rounding_of_shown_figures(spark):
    df = spark.createDataFrame([("x", 1.004, 0.1), ("y", 2.675, 0.0), ("z", None, 1.0)],
                               "_id string, p double, Area_in_hectares double")
    got = {r._id: (r.production, r.yield_per_hectare) for r in jobs.predict_yield(df, "p").collect()}
    assert got["x"] == (1.0, 10.0) and got["y"] == (2.68, None) and got["z"] == (None, None)


def test_unscorable_rows_are_counted(spark, small_dir):
    vocab = jobs.vocabularies(spark, small_dir)
    obs = jobs.observations(spark, small_dir)
    n = jobs.unscorable_rows(obs, vocab)
    lowered = obs.select(*[F.lower(c).alias(c) for c in fx.CATEGORICAL_FEATURES]).collect()
    want = sum(
        1
        for r in lowered
        if (r.State_Name is not None and r.State_Name not in vocab.states)
        or (r.Crop_Type is not None and r.Crop_Type not in vocab.seasons)
        or (r.Crop is not None and r.Crop not in vocab.crops)
    )
    assert n == want


def _plain_backtest(rows, vocab, year):
    """R squared and mean absolute error of one year, by NumPy."""
    vocabularies = {"State_Name": vocab.states, "Crop_Type": vocab.seasons, "Crop": vocab.crops}
    train, test = [[r for r in rows if (r.Crop_Year < year if past else r.Crop_Year == year)] for past in (True, False)]
    columns = []
    for c in fx.FEATURES:
        if c in vocabularies:
            words = [r[c].lower() for r in train if r[c] is not None]
            fill = max(sorted(set(words)), key=words.count)
            columns.append([[float(vocabularies[c].index((r[c] or fill).lower())) for r in side] for side in (train, test)])
        else:
            fill = float(np.median([r[c] for r in train if r[c] is not None]))
            columns.append([[fill if r[c] is None else r[c] for r in side] for side in (train, test)])
    x, x_test = (np.column_stack([np.ones(len(side)), *[c[i] for c in columns]]) for i, side in enumerate((train, test)))
    y, y_test = (np.array([r[fx.LABEL] for r in side]) for side in (train, test))
    missed = y_test - x_test @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - (missed**2).sum() / ((y_test - y_test.mean()) ** 2).sum(), np.abs(missed).mean()


def test_backtest_learns_from_earlier_years_only(spark, small_dir):
    vocab = jobs.vocabularies(spark, small_dir)
    usable, _ = fx.usable_rows(read_table(spark, small_dir, "crop_observations").where("Crop_Year is not null"), vocab)
    last = usable.selectExpr("max(Crop_Year) AS y").first().y
    rows = usable.where(F.col("Crop_Year") >= last - 3).persist()
    found = {r.crop_year: r for r in jobs.backtest(rows, vocab, least_rows=20).collect()}
    plain = rows.collect()
    for year, row in found.items():
        r2, error = _plain_backtest(plain, vocab, year)
        assert row.r2 == pytest.approx(r2, rel=1e-6) and row.mean_absolute_error == pytest.approx(error, rel=1e-6)
        assert (row.train_rows, row.test_rows) == (sum(r.Crop_Year < year for r in plain), sum(r.Crop_Year == year for r in plain))
    changed = rows.withColumn(fx.LABEL, F.when(F.col("Crop_Year") == last, F.col(fx.LABEL) * 9 + 1).otherwise(F.col(fx.LABEL)))
    again = {r.crop_year: r for r in jobs.backtest(changed, vocab, least_rows=20).collect()}
    assert len(found) >= 2 and all(again[year] == row for year, row in found.items() if year < last) and again[last] != found[last]
