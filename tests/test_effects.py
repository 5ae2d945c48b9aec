"""Effect jobs equal their reference SQL and agree with each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlift.plans import effects, effects_sql, evaluation
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

NAMES = ["cohort_difference_in_differences", "activity_matched_effect", "cohort_weekly_event_study", "pilot_change_by_transaction_type"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_matches_sql(spark, duck_odd, duck_small, name, size):
    con = duck_odd if size == "odd" else duck_small
    # Means of amounts differ in their last bits between the engines, so they are compared at five digits.
    assert_matches_sql(getattr(effects, name)(spark, data_dir(size)), con, getattr(effects_sql, name.upper() + "_SQL"), digits=5)


def test_changes_agree_with_the_headline_result_and_add_up_over_types(spark):
    folder = data_dir("sf0.01")
    by_metric = {r.metric: r for r in effects.cohort_difference_in_differences(spark, folder).collect()}
    headline = {r.cohort_group: r for r in evaluation.pilot_impact_evaluation(spark, folder).collect()}
    for metric, row in by_metric.items():
        assert row.treated_change == pytest.approx(headline["treated"][f"change_{metric}"], abs=0.00501)
        assert row.control_change == pytest.approx(headline["control"][f"change_{metric}"], abs=0.00501)
    total = effects.pilot_change_by_transaction_type(spark, folder).agg(F.sum("difference")).first()[0]
    assert total == pytest.approx(by_metric["tx_count"].did)
