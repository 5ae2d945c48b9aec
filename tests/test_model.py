"""Propensity model: exact optimum, fitted preprocessing, unseen levels, save and reload."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardlift.operators import model
from cardlift.operators.features import NUMERIC_FEATURES


def _training_rows(n=600, seed=1):
    rng = np.random.default_rng(seed)
    cities = ["alfa", "beta", "gamma", None]
    channels = ["app", "web", None]
    rows = []
    for i in range(n):
        x = rng.normal(size=7)
        city = cities[i % 4]
        chan = channels[i % 3]
        logit = 0.8 * x[0] - 0.5 * x[4] + (0.7 if city == "beta" else 0.0) - 0.2
        y = int(rng.random() < 1 / (1 + np.exp(-logit)))
        vals = [float(v) for v in x]
        vals[1] = vals[0]  # a collinear pair, as transaction count and active days can be
        if i % 17 == 0:
            vals[5] = None  # missing age
        rows.append((f"c{i:04d}", i, y, *vals, city, chan))
    return rows


SCHEMA = "cliente_id string, tarjeta_id long, target int, " + ", ".join(f"{c} double" for c in NUMERIC_FEATURES) + ", ciudad string, canal_adquisicion string"


def _numpy_optimum(spark, fitted, df):
    tr = df.withColumn("target", F.col("target").cast("double"))
    pre = PipelineModel(stages=fitted.pipeline.stages[:-1])
    x = np.array([r.features.toArray() for r in pre.transform(tr).orderBy("tarjeta_id").select("features").collect()])
    y = np.array([r.target for r in tr.orderBy("tarjeta_id").select("target").collect()])
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    p_mat = np.eye(xa.shape[1])
    p_mat[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y) + p_mat @ w
        h = xa.T @ (xa * (p * (1 - p))[:, None]) + p_mat
        w -= np.linalg.solve(h, g)
    return w


def test_fit_reaches_the_penalised_optimum(spark):
    df = spark.createDataFrame(_training_rows(), SCHEMA)
    fitted = model.fit_propensity(df)
    want = _numpy_optimum(spark, fitted, df)
    got = np.array([c for _, c in model.coefficients(fitted.pipeline)])
    assert got.shape == want.shape
    assert np.max(np.abs(got - want) / np.maximum(np.abs(want), 1e-3)) < 1e-6


def test_fitted_preprocessing_statistics(spark):
    rows = _training_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    stats = {s.feature: s for s in model.fit_numeric_stats(df)}
    age = np.array([r[3 + 5] for r in rows if r[3 + 5] is not None])
    median = float(np.median(age))
    filled = np.array([r[3 + 5] if r[3 + 5] is not None else median for r in rows])
    assert stats["age"].fill_value == pytest.approx(median)
    assert stats["age"].mean == pytest.approx(filled.mean())
    assert stats["age"].std == pytest.approx(filled.std())
    fills = model.fit_category_fill(df)
    # alfa, beta and gamma appear equally often: the tie goes to the smallest.
    assert fills["ciudad"] == "alfa"
    assert fills["canal_adquisicion"] == "app"


def test_levels_names_and_unseen_level(spark):
    df = spark.createDataFrame(_training_rows(), SCHEMA)
    fitted = model.fit_propensity(df)
    names = model.input_names(fitted.pipeline)
    assert names[:7] == NUMERIC_FEATURES
    assert names[7:] == ["ciudad_alfa", "ciudad_beta", "ciudad_gamma", "canal_adquisicion_app", "canal_adquisicion_web"]
    unseen = spark.createDataFrame([("z", 1, 0, *([0.0] * 7), "delta", "kiosk")], SCHEMA)
    vec = fitted.pipeline.stages[3].transform(
        fitted.pipeline.stages[2].transform(fitted.pipeline.stages[1].transform(fitted.pipeline.stages[0].transform(unseen)))
    ).first().features.toArray()
    assert list(vec[7:]) == [0.0] * 5


def test_saved_model_scores_identically(spark):
    df = spark.createDataFrame(_training_rows(), SCHEMA)
    fitted = model.fit_propensity(df)
    path = tempfile.mkdtemp(prefix="cardlift-model-") + "/model"
    fitted.pipeline.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = {r.cliente_id: r.priority_score for r in model.predict(fitted.pipeline, df).collect()}
    b = {r.cliente_id: r.priority_score for r in model.predict(again, df).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == b[k] for k in a)
