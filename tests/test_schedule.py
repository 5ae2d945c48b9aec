"""The model registry, scheduled scoring and challenger models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlift.operators import metrics, model
from cardlift.plans import schedule, targeting, waves
from cardlift.sources.registry import ModelRegistry
from tests.conftest import data_dir


def test_versions_know_only_the_labels_of_their_date(spark):
    folder = data_dir("sf0.01")
    found = schedule.model_registry_run(spark, folder).orderBy("version").collect()
    rows = targeting.training_feature_table(spark, folder).toPandas()
    assert [str(r.trained_at) for r in found] == list(schedule.TRAINING_DATES)
    assert [r.is_current for r in found] == [False, False, True]
    for r in found:
        known = rows[rows.reference_date + np.timedelta64(31, "D") <= np.datetime64(r.trained_at)]
        assert (r.training_rows, r.positives) == (len(known), known.target.sum())
        rate = known.target.mean()
        assert 0 < r.log_loss <= -(rate * np.log(rate) + (1 - rate) * np.log(1 - rate))


def test_registering_leaves_earlier_versions_alone(spark, tmp_path):
    rows = targeting.training_feature_table(spark, data_dir("sf0.01")).checkpoint()
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.versions().count() == 0 and registry.current_at("2030-01-01") is None
    schedule.register_versions(rows, registry, ("2020-01-01 00:00:00", "2026-06-01 00:00:00"))
    assert registry.count() == 1  # at the first date no label was known
    scores = lambda: sorted(tuple(r) for r in model.predict(registry.load(1), rows).select("tarjeta_id", "priority_score").collect())
    before = scores()
    schedule.register_versions(rows, registry, ("2026-08-01 00:00:00",))
    assert registry.count() == 2 and scores() == before
    assert registry.current_at("2026-07-31 00:00:00") == 1 and registry.current_at("2026-08-01 00:00:00") == 2


def test_scoring_again_replaces_only_its_date(spark, tmp_path):
    folder = data_dir("sf0.01")
    both = sorted(map(tuple, schedule.scheduled_scoring_run(spark, folder).collect()))
    again = sorted(map(tuple, schedule.scheduled_scoring_run(spark, folder, (schedule.SCORING_DATES[1],)).collect()))
    assert again == [r for r in both if str(r[0]) == schedule.SCORING_DATES[1]]
    first = [r for r in both if str(r[0]) == schedule.SCORING_DATES[0]]
    assert sorted(r[4] for r in first) == list(range(1, len(first) + 1)) and {r[2] for r in first} == {2}
    assert sorted(map(tuple, schedule.scheduled_scoring_run(spark, folder, (schedule.SCORING_DATES[0],)).collect())) == first
    assert schedule.scheduled_scoring_run(spark, folder, ("2026-05-01 00:00:00",)).count() == 0


def test_challengers_stand_beside_the_same_model(spark):
    found = {r.scorer: tuple(r)[1:] for r in waves.challenger_model_comparison(spark, data_dir("sf0.01")).collect()}
    assert set(found) == {"logistic", "random_forest", "boosted_trees"}
    judged = {r.scorer: tuple(r)[1:] for r in waves.out_of_time_validation(spark, data_dir("sf0.01")).collect()}
    assert found["logistic"] == pytest.approx(judged["model"])


def test_trees_find_a_band_and_repeat_themselves(spark):
    rows = targeting.training_feature_table(spark, data_dir("sf0.1")).where("age IS NOT NULL").checkpoint()
    low, high = rows.approxQuantile("age", [0.25, 0.75], 0.001)
    rows = rows.withColumn("target", F.col("age").between(low, high).cast("int"))
    for trees in model.tree_challengers().values():
        scores = []
        for train in (rows, rows.orderBy("age").repartition(3)):
            scored = model.predict_trees(model.fit_trees(train, trees, "tarjeta_id"), rows, out="score")
            assert metrics.roc_auc(scored, "score", "target").first().auc > 0.9
            scores.append(sorted(tuple(r) for r in scored.select("tarjeta_id", "score").collect()))
        assert scores[0] == scores[1]
