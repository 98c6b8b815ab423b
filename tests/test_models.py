"""Logistic coefficients against a NumPy Newton solution; bundles reload exactly."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import explain, features, models
from riskloom.schema import FEATURES, LABEL


def _toy(spark, n=400, seed=4):
    rnd = np.random.default_rng(seed)
    x = rnd.normal(size=(n, 29))
    y = (x[:, 0] * 1.5 - x[:, 3] + rnd.normal(size=n) > 1.8).astype(int)
    rows = [(int(i), float(i), *map(float, x[i, :28]), float(abs(x[i, 28]) * 50), int(y[i])) for i in range(n)]
    cols = "row_id long, Time double, " + ", ".join(f"V{i} double" for i in range(1, 29)) + ", Amount double, Class int"
    return spark.createDataFrame(rows, cols)


def _newton(X, y, w):
    Xb = np.hstack([np.ones((len(X), 1)), X])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1])
    pen[0, 0] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (p - y)) + pen @ beta
        hess = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_newton(spark):
    df = _toy(spark)
    mean, scale = features.scaler_values(features.scaler_fit(df))
    weights = models.class_weight_values(df)
    b = models.fit_logistic(df, mean, scale, weights)
    pdf = df.toPandas()
    X = pdf[FEATURES].to_numpy().copy()
    X[:, -1] = (X[:, -1] - mean) / scale
    y = pdf[LABEL].to_numpy()
    w = np.where(y == 1, weights["balanced"][1], weights["balanced"][0])
    beta = _newton(X, y, w)
    assert b.intercept == pytest.approx(beta[0], abs=1e-4)
    assert np.allclose(b.coefficients, beta[1:], atol=1e-4)


def test_bundle_round_trip(spark, scratch):
    df = _toy(spark)
    mean, scale = features.scaler_values(features.scaler_fit(df))
    b = models.fit_logistic(df, mean, scale, models.class_weight_values(df))
    b.operating_point = {"threshold": 0.37}
    models.save_bundle(spark, b, os.path.join(scratch, "b"))
    loaded = models.load_bundle(spark, os.path.join(scratch, "b"))
    before = {r["row_id"]: r["proba"] for r in b.score(df).collect()}
    after = {r["row_id"]: r["proba"] for r in loaded.score(df).collect()}
    assert before == after and loaded.operating_point["threshold"] == 0.37
    models.save_bundle(spark, models.Bundle("logistic_regression", "linear", 0.0, 1.0, 0.0, [0.0] * 29),
                       os.path.join(scratch, "partial"))
    with pytest.raises(FileNotFoundError):
        models.load_bundle(spark, os.path.join(scratch, "partial"))


def test_linear_attributions_add_up(spark):
    df = _toy(spark)
    mean, scale = features.scaler_values(features.scaler_fit(df))
    b = models.fit_logistic(df, mean, scale, models.class_weight_values(df))
    sample = explain.seeded_sample(df, 100, 42)
    assert sample.count() == 100
    assert sorted(r["row_id"] for r in explain.seeded_sample(df.repartition(3), 100, 42).collect()) == sorted(
        r["row_id"] for r in sample.collect())
    inputs = features.model_features(models.SCALED)
    attr = explain.linear_attributions(b.model_inputs(sample), inputs, FEATURES, b.coefficients)
    per_row = attr.groupBy("row_id").agg(F.sum("shap_value").alias("s"), F.sum(F.col("coefficient") * F.col("background_mean")).alias("c"))
    margins = b.model_inputs(sample).select("row_id", b.margin().alias("m"))
    for r in per_row.join(margins, "row_id").collect():
        assert r["s"] + b.intercept + r["c"] == pytest.approx(r["m"], abs=1e-9)
    means = attr.groupBy("feature").agg(F.avg("shap_value").alias("a")).collect()
    assert all(abs(r["a"]) < 1e-9 for r in means)
