"""Targeting populations, features and fitted statistics equal their reference SQL."""

from __future__ import annotations

import pytest

from cardlift.plans import targeting, targeting_sql
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

NAMES = [
    "training_population", "candidate_population", "eligibility_audit", "label_audit",
    "training_feature_table", "candidate_features", "feature_distribution_comparison",
    "feature_rule_violations", "numeric_feature_scaling", "categorical_feature_levels", "baseline_decile_lift",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, duck_odd, name):
    df = getattr(targeting, name)(spark, data_dir("odd"))
    assert_matches_sql(df, duck_odd, getattr(targeting_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["training_feature_table", "candidate_features"])
def test_features_match_sql_at_small_scale(spark, duck_small, name):
    df = getattr(targeting, name)(spark, data_dir("sf0.01"))
    assert_matches_sql(df, duck_small, getattr(targeting_sql, name.upper() + "_SQL"))
