"""Plan guards: no job pairs rows without a join key."""

from __future__ import annotations

import pytest

from cardlift.plans import effects, evaluation, profiling, targeting, waves
from tests.conftest import data_dir

JOBS = [
    (evaluation, n)
    for n in [
        "card_ownership", "holder_coverage", "pilot_campaign_summary", "campaign_holder_overlap",
        "monthly_event_counts", "prior_contact_gap", "contact_alignment_funnel", "activation_delay_distribution",
        "follow_up_coverage", "pilot_cohort", "cohort_pre_metrics", "standardized_mean_differences",
        "physical_conversion_summary", "conversion_by_issue_month", "cohort_period_events", "cohort_period_panel",
        "monthly_transaction_coverage", "pilot_impact_evaluation", "median_treated_issue_date",
        "cohort_baseline_comparison", "cohort_period_summary",
    ]
] + [
    (targeting, n)
    for n in ["training_population", "candidate_population", "eligibility_audit", "label_audit",
              "training_feature_table", "candidate_features", "feature_rule_violations",
              "feature_distribution_comparison", "stratified_holdout_split", "baseline_decile_lift"]
] + [
    (effects, n)
    for n in ["cohort_difference_in_differences", "activity_matched_effect", "cohort_weekly_event_study",
              "pilot_change_by_transaction_type"]
] + [
    (waves, n) for n in ["scoring_snapshot_readiness", "activation_label_maturity"]
] + [
    (profiling, n)
    for n in ["table_overview", "column_profile", "duplicate_row_counts", "key_audit", "orphan_key_summary",
              "orphan_row_share", "shared_national_ids", "category_cardinality", "castability_audit",
              "category_variant_map", "card_type_status_crosstab", "refund_sign_crosstab",
              "activation_null_rate_by_type", "amount_audit_by_type", "table_time_spans", "amount_distribution",
              "top_uncastable_values", "orphan_key_values", "conflicting_customer_records"]
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_cartesian_or_nested_loop_join(spark, module, name):
    plan = getattr(module, name)(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
