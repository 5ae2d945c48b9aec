"""Wave planning jobs: reference SQL where a result is fixed, and the laws of draws and cuts."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cardlift.operators.split import random_share
from cardlift.plans import targeting, targeting_sql, waves, waves_sql
from tests.compare import assert_matches_sql
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["scoring_snapshot_readiness", "activation_label_maturity", "feature_stability_index"])
@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_matches_sql(spark, duck_odd, duck_small, name, size):
    con = duck_odd if size == "odd" else duck_small
    assert_matches_sql(getattr(waves, name)(spark, data_dir(size)), con, getattr(waves_sql, name.upper() + "_SQL"))


def test_calendar_days_match_sql(spark, duck_small):
    rows = targeting.calendar_active_days_features(spark, data_dir("sf0.01"))
    assert_matches_sql(rows, duck_small, waves_sql.CALENDAR_ACTIVE_DAYS_FEATURES_SQL)
    assert rows.where("active_days > active_timestamps OR active_timestamps > tx_count OR active_days > 61").isEmpty()


def test_out_of_time_counts_and_baseline_match_brute_force(spark, duck_small):
    found = {r.scorer: r for r in waves.out_of_time_validation(spark, data_dir("sf0.01")).collect()}
    rows = duck_small.execute(targeting_sql.TRAINING_FEATURE_TABLE_SQL).fetch_df()
    test = rows[rows.reference_date >= waves.VALIDATION_SPLIT]
    early = rows.reference_date + timedelta(days=31) <= waves.VALIDATION_SPLIT
    pos, neg = test[test.target == 1].tx_count, test[test.target == 0].tx_count
    wins = sum((p > neg).sum() + 0.5 * (p == neg).sum() for p in pos)
    baseline = found["tx_count"]
    assert (baseline.train_rows, baseline.test_rows, baseline.test_positives) == (early.sum(), len(test), len(pos))
    assert baseline.auc == pytest.approx(wins / (len(pos) * len(neg)))
    assert found["model"].top_rows == baseline.top_rows and 0 <= found["model"].auc <= 1


def test_without_early_issues_there_is_no_model_to_judge(spark):
    found = {r.scorer: r for r in waves.out_of_time_validation(spark, data_dir("odd"), "2020-01-01 00:00:00").collect()}
    assert found["model"].train_rows == 0
    assert found["model"].auc is None and found["model"].top_rows is None


def test_budget_cuts_are_prefixes_of_the_ranking(spark):
    n = targeting.targeting_run(spark, data_dir("odd")).count()
    cuts = {}
    for r in waves.ranking_budget_cuts(spark, data_dir("odd")).collect():
        cuts.setdefault(r.cut, []).append(r.priority_rank)
    assert set(cuts) == {"top_10_percent", "top_30_percent", "decile_10", "deciles_10_9"}
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in cuts.values())
    assert len(cuts["top_10_percent"]) == len(cuts["decile_10"]) == math.ceil(n / 10)
    with pytest.raises(ValueError):
        waves.ranking_budget_cuts(spark, data_dir("odd"), shares=(0.0,))


def test_assignment_has_exact_shares_and_keeps_the_ranking(spark):
    ranking = targeting.targeting_run(spark, data_dir("odd"))
    assigned = waves.randomized_wave_assignment(spark, data_dir("odd"))
    assert sorted(assigned.drop("arm").collect()) == sorted(ranking.collect())
    arms = Counter((r.priority_decile, r.arm) for r in assigned.collect())
    for decile in {d for d, _ in arms}:
        m = arms[decile, "control"] + arms[decile, "card"]
        assert arms[decile, "control"] == -(-m // 5)


def test_draw_depends_on_the_seed_and_not_on_the_row_order(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3).cast("int").alias("g"))
    drawn = lambda df, seed: {r.id for r in random_share(df, "g", "id", 0.2, seed).where("drawn").collect()}
    first = drawn(rows, 1)
    assert first == drawn(rows.repartition(5).orderBy(F.desc("id")), 1)
    assert first != drawn(rows, 2) and len(first) == 67 * 3
