"""Profiling reports equal their reference SQL on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlift.functions import is_plain_date_text
from cardlift.plans import profiling, profiling_sql
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

NAMES = [
    "table_overview", "column_profile", "duplicate_row_counts", "key_audit", "orphan_key_summary",
    "orphan_key_values", "orphan_row_share", "shared_national_ids", "conflicting_customer_records",
    "category_cardinality", "castability_audit", "top_uncastable_values", "silver_value_frequencies",
    "category_variant_map", "amount_distribution", "card_type_status_crosstab", "refund_sign_crosstab",
    "activation_null_rate_by_type", "amount_audit_by_type", "table_time_spans", "never_activated_cards",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, duck_odd, name):
    df = getattr(profiling, name)(spark, data_dir("odd"))
    assert_matches_sql(df, duck_odd, getattr(profiling_sql, name.upper() + "_SQL"))


def test_conflicting_records_are_in_review_order(spark, duck_odd):
    df = profiling.conflicting_customer_records(spark, data_dir("odd"))
    assert_matches_sql(df, duck_odd, profiling_sql.CONFLICTING_CUSTOMER_RECORDS_SQL, ordered=True)


def test_approximate_quantiles_stay_within_rank_error(spark):
    approx = profiling.approximate_amount_quantiles(spark, data_dir("odd")).collect()
    from cardlift.plans.context import Run

    tx = Run(spark, data_dir("odd")).transactions.where(F.col("monto").isNotNull())
    values = {}
    for r in tx.select("tipo_transaccion", F.col("monto").cast("double").alias("v")).collect():
        values.setdefault(r.tipo_transaccion, []).append(r.v)
    for row in approx:
        vs = sorted(values[row.tipo_transaccion])
        n = len(vs)
        assert row.n == n
        for q, got in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            ranks = [i for i, v in enumerate(vs, start=1) if v == got]
            assert ranks, "an approximate percentile must be an actual amount"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_plain_dates_are_recognised_without_parsing_by_pattern(spark):
    # Made-up texts: real dates with whitespace of any kind around them, then dates that do not exist or have another form.
    plain = ["2024-02-29", " 29/02/2024 ", "2024-02-29 23:59:59\n", "29/02/2024 00:00:00", "2024-02-29T10:00:00", "2024-02-29T10:00:00Z"]
    other = ["2023-02-29", "29/02/2023", "13/13/2024", "2024-02-29 24:00:00", "2024-02-29 10:00:00Z", "2024-2-9", "1709164800", "20 24-02-29", "", None]
    texts = spark.createDataFrame([(t, t in plain) for t in plain + other], "text string, want boolean")
    tested = texts.select("text", "want", is_plain_date_text("text").alias("got"))
    assert [r for r in tested.collect() if r.got != r.want] == []
    assert "gettimestamp" not in tested._jdf.queryExecution().optimizedPlan().toString().lower()
