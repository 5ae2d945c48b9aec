"""Programme evaluation jobs equal their reference SQL on the odd tables and at sf0.01."""

from __future__ import annotations

import pytest

from cardlift.plans import evaluation, evaluation_sql
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

NAMES = [
    "card_ownership", "holder_coverage", "pilot_campaign_summary", "campaign_holder_overlap",
    "monthly_event_counts", "prior_contact_gap", "contact_alignment_funnel", "activation_delay_distribution",
    "follow_up_coverage", "median_treated_issue_date", "pilot_cohort", "cohort_pre_metrics",
    "cohort_baseline_comparison", "standardized_mean_differences", "physical_conversion_summary",
    "conversion_by_issue_month", "cohort_period_events", "cohort_period_panel", "cohort_period_summary",
    "monthly_transaction_coverage", "pilot_impact_evaluation", "campaign_response_by_channel",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, duck_odd, name):
    df = getattr(evaluation, name)(spark, data_dir("odd"))
    assert_matches_sql(df, duck_odd, getattr(evaluation_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["pilot_impact_evaluation", "cohort_period_summary", "prior_contact_gap"])
def test_matches_sql_at_small_scale(spark, duck_small, name):
    df = getattr(evaluation, name)(spark, data_dir("sf0.01"))
    assert_matches_sql(df, duck_small, getattr(evaluation_sql, name.upper() + "_SQL"))


def test_cohort_options_derive_control_date_and_drop_null_anchors(spark):
    from pyspark.sql import functions as F

    from cardlift.plans.context import MEDIAN_TREATED_ISSUE

    folder = data_dir("odd")
    median = evaluation.median_treated_issue_date(spark, folder).first().median_issue
    derived = evaluation.pilot_cohort(spark, folder, control_date=MEDIAN_TREATED_ISSUE)
    control_dates = {r.index_date for r in derived.where(F.col("cohort_group") == "control").select("index_date").distinct().collect()}
    assert control_dates == {median}
    kept = evaluation.pilot_cohort(spark, folder)
    dropped = evaluation.pilot_cohort(spark, folder, drop_null_anchors=True)
    nulls = kept.where(F.col("index_date").isNull()).count()
    assert dropped.count() == kept.count() - nulls
    assert dropped.where(F.col("index_date").isNull()).count() == 0
