"""Redrawn ranking quality against pair counting, and the interval of the model's advantage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlift.operators.resampling import redrawn_quality, redrawn_weights
from cardlift.plans import waves
from tests.conftest import data_dir

DRAWS = 20


def test_every_draw_equals_pair_counting_with_ties_over_partitions(spark):
    # A third of the rows share one score, so their rows lie in several tasks.
    rows = spark.range(1500).select(
        F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") % 11).alias("score"),
        (F.xxhash64("id") % 4 == 0).cast("int").alias("target"),
        (F.col("id") % 400).cast("string").alias("customer"),
        (F.col("id") % 7 == 0).alias("chosen"),
    )
    auc, rate = redrawn_quality(rows, "score", "target", "customer", "chosen", DRAWS)
    table = rows.withColumn("unit", F.xxhash64(F.lit(42), "customer")).toPandas()
    weights = redrawn_weights(table.unit.to_numpy(), DRAWS)
    score, y, top = table.score.to_numpy(), table.target.to_numpy() == 1, table.chosen.to_numpy()
    wins = (score[y][:, None] > score[~y]) + 0.5 * (score[y][:, None] == score[~y])
    for draw in range(DRAWS + 1):
        p, n = weights[y, draw], weights[~y, draw]
        assert auc[draw] == pytest.approx(p @ wins @ n / (p.sum() * n.sum()))
        assert rate[draw] == pytest.approx(weights[y & top, draw].sum() / weights[top, draw].sum())
    again, _ = redrawn_quality(rows.repartition(3).orderBy(F.desc("customer")), "score", "target", "customer", "chosen", DRAWS)
    assert (again == auc).all()
    assert not (redrawn_quality(rows, "score", "target", "customer", "chosen", DRAWS, seed=1)[0][1:] == auc[1:]).any()


def test_weights_are_poisson_counts():
    weights = redrawn_weights(np.arange(2000), 500)[:, 1:]
    shares = [(weights == k).mean() for k in range(4)]
    assert shares == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.003)
    assert np.corrcoef(weights[:, :2].T)[0, 1] == pytest.approx(0, abs=0.08)


def test_tables_without_rows_or_without_a_class_have_no_quality(spark):
    rows = spark.createDataFrame([(1.0, 1, "a", True), (2.0, 1, "b", False)], "score double, target int, customer string, chosen boolean")
    auc, rate = redrawn_quality(rows, "score", "target", "customer", "chosen", DRAWS)
    assert np.isnan(auc).all() and rate[0] == 1
    auc, rate = redrawn_quality(rows.limit(0), "score", "target", "customer", "chosen", DRAWS)
    assert np.isnan(auc).all() and np.isnan(rate).all()


def test_interval_holds_the_advantage_of_the_validation(spark):
    found = {r.metric: r for r in waves.model_advantage_interval(spark, data_dir("sf0.01")).collect()}
    judged = {r.scorer: r for r in waves.out_of_time_validation(spark, data_dir("sf0.01")).collect()}
    for metric, row in found.items():
        assert row.model_value == pytest.approx(judged["model"][metric])
        assert row.baseline_value == pytest.approx(judged["tx_count"][metric])
        assert row.low <= row.advantage <= row.high
    early = waves.model_advantage_interval(spark, data_dir("odd"), "2020-01-01 00:00:00").collect()
    assert all(r.model_value is None and r.low is None and r.baseline_value is not None for r in early)
