"""Reports on the model and the ranking against plain Python over the rows they summarise."""

from __future__ import annotations

import pytest

from cardlift.plans import targeting
from tests.conftest import data_dir


def test_coefficients_are_ranked_by_size_and_drivers_by_sign(spark):
    rows = targeting.propensity_coefficients(spark, data_dir("odd")).collect()
    size = {r.feature: r.coefficient for r in rows if r.feature != "intercept"}
    by_size = sorted(size, key=lambda f: (-abs(size[f]), f))
    assert {r.feature: r.abs_rank for r in rows} == {"intercept": None} | {f: i + 1 for i, f in enumerate(by_size)}
    expected = set()
    for direction, sign in (("positive", 1), ("negative", -1)):
        strongest = sorted((-sign * c, f) for f, c in size.items() if sign * c > 0)[:3]
        expected |= {(direction, i + 1, f) for i, (_, f) in enumerate(strongest)}
    drivers = targeting.top_model_drivers(spark, data_dir("odd"), k=3).collect()
    assert {(r.direction, r["rank"], r.feature) for r in drivers} == expected and len(drivers) == len(expected)
    assert all(r.coefficient == pytest.approx(size[r.feature]) for r in drivers)


def test_baseline_top_decile_is_that_of_sorted_holdout_rows(spark):
    found = {r.scorer: r for r in targeting.model_vs_baseline_top_decile(spark, data_dir("odd")).collect()}
    held_out = targeting.stratified_holdout_split(spark, data_dir("odd")).where("split = 'test'").select("cliente_id", "tarjeta_id", "reference_date")
    keys = held_out.columns
    test = targeting.training_feature_table(spark, data_dir("odd")).join(held_out.distinct(), keys, "left_semi").collect()
    ordered = sorted(test, key=lambda r: (r.tx_count, r.cliente_id, r.tarjeta_id))
    top = [r.target for i, r in enumerate(ordered) if 10 * i > 9 * (len(ordered) - 1)]
    baseline = found["baseline_tx_count"]
    assert baseline.rows == found["model"].rows == len(top)
    assert baseline.positive_rate == pytest.approx(sum(top) / len(top))
    assert baseline.lift == pytest.approx(sum(top) / len(top) / (sum(r.target for r in test) / len(test)))


def test_summary_covers_every_candidate_of_the_ranking(spark):
    deciles = {}
    for r in targeting.targeting_run(spark, data_dir("odd")).collect():
        deciles.setdefault(r.priority_decile, []).append(r.priority_score)
    found = targeting.ranking_summary(spark, data_dir("odd")).collect()
    assert {r.priority_decile for r in found} == set(deciles) and len(found) == len(deciles)
    for r in found:
        scores = deciles[r.priority_decile]
        assert (r.candidates, r.min_score, r.max_score) == (len(scores), min(scores), max(scores))
        assert r.mean_score == pytest.approx(sum(scores) / len(scores))
