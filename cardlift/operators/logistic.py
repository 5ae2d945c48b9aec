"""L2-penalised logistic regression fitted exactly by distributed Newton steps.

Objective: total log-loss plus half the squared norm of the weights, with an
unpenalised intercept. Its optimum is unique. Each Newton iteration is one
pass over the rows: each task sums its gradient (d values) and Hessian
(d x d values) with NumPy over Arrow batches, and Spark's vector summariser
adds the per-task sums, so only d-sized statistics reach the driver, where
the small d x d system is solved. A first-order solver stalls
near the optimum when inputs are nearly collinear; Newton converges
quadratically, typically in under ten passes.

Both the estimator and the fitted model are Spark ML pipeline stages that
save and load with the pipeline.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasTol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class _HasScoreCol(Params):
    scoreCol = Param(Params._dummy(), "scoreCol", "output probability of class 1", TypeConverters.toString)

    def getScoreCol(self) -> str:
        return self.getOrDefault(self.scoreCol)


def _margin(features: Column, coefficients: list[float], intercept: float) -> Column:
    x = vector_to_array(features)
    w = F.array(*[F.lit(float(c)) for c in coefficients]) if coefficients else F.array().cast("array<double>")
    dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return dot + F.lit(float(intercept))


def _sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


class PenalizedLogisticRegression(
    Estimator, HasFeaturesCol, HasLabelCol, HasMaxIter, HasTol, _HasScoreCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator for the L2-penalised logistic objective (penalty weight ``l2``, intercept free)."""

    l2 = Param(Params._dummy(), "l2", "weight of half the squared coefficient norm", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", scoreCol="score", l2=1.0, maxIter=50, tol=1e-10):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", scoreCol="score", l2=1.0, maxIter=50, tol=1e-10)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LogisticModel":
        feats, label = self.getFeaturesCol(), self.getLabelCol()
        rows = dataset.select(
            F.concat(vector_to_array(F.col(feats)), F.array(F.lit(1.0))).alias("x"), F.col(label).cast("double").alias("y")
        )
        first = rows.select(F.size("x")).first()
        d = int(first[0]) if first else 1
        lam = self.getOrDefault(self.l2)
        penalty = np.eye(d) * lam
        penalty[-1, -1] = 0.0
        beta = np.zeros(d)
        rows = rows.persist()
        try:
            for _ in range(self.getMaxIter()):
                step = self._newton_step(rows, beta, penalty)
                beta = beta - step
                if np.max(np.abs(step)) <= self.getTol() * max(1.0, np.max(np.abs(beta))):
                    break
            else:
                raise RuntimeError(f"the fit has not converged after {self.getMaxIter()} steps")
        finally:
            rows.unpersist()
        model = LogisticModel(coefficients=[float(b) for b in beta[:-1]], intercept=float(beta[-1]))
        model._set(featuresCol=feats, scoreCol=self.getScoreCol())
        return model

    @staticmethod
    def _newton_step(rows: DataFrame, beta: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        d = len(beta)
        partials = rows.mapInPandas(_gradient_hessian(beta), "g array<double>, h array<double>")
        sums = partials.select(
            Summarizer.sum(array_to_vector(F.col("g"))).alias("g"), Summarizer.sum(array_to_vector(F.col("h"))).alias("h")
        ).first()
        if sums is None or sums["g"] is None:
            return np.zeros(d)
        g = np.asarray(sums["g"].toArray()) + penalty @ beta
        h = np.asarray(sums["h"].toArray()).reshape(d, d) + penalty
        return np.linalg.lstsq(h, g, rcond=None)[0]


def _gradient_hessian(beta: np.ndarray):
    """Per-partition sums of the log-loss gradient and Hessian, vectorised with NumPy.

    Each task emits one row of d + d*d numbers, however many rows it read.
    """
    d = len(beta)

    def partial_sums(batches):
        g = np.zeros(d)
        h = np.zeros((d, d))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = np.stack(pdf["x"].to_numpy())
            y = pdf["y"].to_numpy(dtype=float)
            p = 0.5 * (1.0 + np.tanh(0.5 * (x @ beta)))
            g += x.T @ (p - y)
            h += (x * (p * (1.0 - p))[:, None]).T @ x
        if seen:
            yield pd.DataFrame({"g": [g.tolist()], "h": [h.ravel().tolist()]})

    return partial_sums


class LogisticModel(Model, HasFeaturesCol, _HasScoreCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted coefficients; adds the probability of class 1 as ``scoreCol``, computed in the JVM."""

    coefficients = Param(Params._dummy(), "coefficients", "weights in feature order", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, coefficients=None, intercept=0.0, featuresCol="features", scoreCol="score"):
        super().__init__()
        self._setDefault(coefficients=[], intercept=0.0, featuresCol="features", scoreCol="score")
        self._set(**self._input_kwargs)

    def getCoefficients(self) -> list[float]:
        return list(self.getOrDefault(self.coefficients))

    def getIntercept(self) -> float:
        return float(self.getOrDefault(self.intercept))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = _margin(F.col(self.getFeaturesCol()), self.getCoefficients(), self.getIntercept())
        return dataset.withColumn(self.getScoreCol(), _sigmoid(m))
