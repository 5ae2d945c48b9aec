"""Uplift, survival curves and weighted effects recover what was planted and match plain calculations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardlift.operators import survival, uplift
from cardlift.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cardlift.plans import effects, waves, waves_sql
from cardlift.plans.uplift import rank_by_uplift
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

SCHEMA = "cliente_id string, arm string, outcome int, " + ", ".join([f"{f} double" for f in NUMERIC_FEATURES] + [f"{f} string" for f in CATEGORICAL_FEATURES])


def experiment(n: int, seed: int = 5, gain: float = 0.5) -> list[tuple]:
    """Made-up customers: the card raises the outcome by ``gain`` for the channel 'app' alone."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        arm, channel = rng.choice(["card", "control"]), rng.choice(["app", "web", "branch"])
        chance = 0.2 + gain * (arm == "card" and channel == "app")
        rows.append((f"C{i}", arm, int(rng.random() < chance), *[None if f == "age" and i % 7 == 0 else rng.random() for f in NUMERIC_FEATURES], rng.choice("ab"), channel))
    return rows


def test_planted_gain_is_recovered(spark, tmp_path):
    rows = experiment(3000)
    folder = rank_by_uplift(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    ranked = spark.read.parquet(f"{folder}/uplift_ranking").collect()
    app = {r[0] for r in rows if r[-1] == "app"}
    mean = lambda ids: sum(r.uplift for r in ranked if (r.cliente_id in app) == ids) / sum((r.cliente_id in app) == ids for r in ranked)
    assert mean(True) == pytest.approx(0.5, abs=0.08) and mean(False) == pytest.approx(0, abs=0.05)
    assert [r.cliente_id for r in sorted(ranked, key=lambda r: r.uplift_rank)] == [r.cliente_id for r in sorted(ranked, key=lambda r: (-r.uplift, r.cliente_id))]
    curve = spark.read.parquet(f"{folder}/qini_curve").orderBy("point").collect()
    assert len(curve) == 20 and curve[-1].customers == 3000 and curve[-1].gain == pytest.approx(curve[-1].random_gain)
    assert curve[6].gain > 1.5 * curve[6].random_gain and curve[0].qini > 0


def test_qini_curve_by_hand(spark):
    rows = [("a", "card", 1), ("b", "control", 0), ("c", "card", 1), ("d", "control", 1), ("e", "card", 0), ("f", "control", 0), ("x", "card", None)]
    ranked = spark.createDataFrame([(*r, i + 1 if r[0] != "x" else None) for i, r in enumerate(rows)], "cliente_id string, arm string, outcome int, uplift_rank long")
    found = [(r.customers, r.card, r.control, r.gain, r.random_gain) for r in uplift.qini_curve(ranked, 2).orderBy("point").collect()]
    assert found == [(3, 2, 1, 2.0, 0.5), (6, 3, 3, 1.0, 1.0)]


def test_arm_without_both_outcomes_gives_no_scores(spark):
    rows = [(*r[:2], 1 if r[1] == "card" else r[2], *r[3:]) for r in experiment(50)]
    ranked = uplift.rank_uplift(uplift.score_uplift(spark.createDataFrame(rows, SCHEMA)))
    assert ranked.where("card_score IS NULL AND control_score IS NULL AND uplift IS NULL AND uplift_rank IS NULL").count() == 50


def test_event_share_by_hand(spark):
    rows = [(1, True), (2, True), (2, False), (3, True), (3, True), (5, False), (None, True)]
    found = survival.event_share_by_day(spark.createDataFrame(rows, "day long, happened boolean")).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.events) for r in found] == [(1, 6, 1), (2, 5, 1), (3, 3, 2)]
    assert [r.share for r in found] == pytest.approx([1 / 6, 1 / 3, 1 - 2 / 3 * 1 / 3])


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_activation_curve_matches_sql(spark, duck_odd, duck_small, size):
    con = duck_odd if size == "odd" else duck_small
    assert_matches_sql(waves.activation_time_curve(spark, data_dir(size)), con, waves_sql.ACTIVATION_TIME_CURVE_SQL)


def test_weights_balance_the_groups(spark):
    folder = data_dir("sf0.01")
    found = {r.metric: r for r in effects.weighted_pilot_effect(spark, folder).collect()}
    plain = {r.metric: r for r in effects.cohort_difference_in_differences(spark, folder).collect()}
    for metric, row in found.items():
        # Members without an index date have no activity, so the sums over members agree.
        assert row.treated_change * row.treated_members == pytest.approx(plain[metric].treated_change * plain[metric].treated_members)
        assert 0 < row.effective_controls <= row.control_members and row.std_error > 0
        assert row.effect == pytest.approx(row.treated_change - row.control_change)
    balance = effects.pilot_weighting_balance(spark, folder)
    before, after = balance.agg(F.avg(F.abs("difference")), F.avg(F.abs("weighted_difference"))).first()
    assert after < before / 2


def test_weighted_effect_matches_a_plain_calculation(spark):
    run = effects.Run(spark, data_dir("odd"))
    rows = effects._weighted_members(run).toPandas()
    t, c = rows[rows.target == 1], rows[rows.target == 0]
    found = {r.metric: r for r in effects.weighted_pilot_effect(spark, data_dir("odd")).collect()}
    for m in effects.METRICS:
        mean_t, mean_c = t[f"change_{m}"].mean(), (c.weight * c[f"change_{m}"]).sum() / c.weight.sum()
        a, b = ((t[f"change_{m}"] - mean_t) ** 2).sum(), (c.weight**2 * (c[f"change_{m}"] - mean_c) ** 2).sum()
        assert found[m].effect == pytest.approx(mean_t - mean_c)
        assert found[m].std_error == pytest.approx((a / len(t) ** 2 + b / c.weight.sum() ** 2) ** 0.5)
