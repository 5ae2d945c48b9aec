"""Unreadable raw values: hand-worked rows, and reference SQL over whole tables."""

from __future__ import annotations

import pytest

from cardlift.plans.quarantine import rejected_value_quarantine, rejected_values
from cardlift.plans.quarantine_sql import REJECTED_VALUE_QUARANTINE_SQL
from cardlift.sources.raw import RAW_SCHEMAS
from tests.compare import assert_matches_sql
from tests.conftest import data_dir


def test_only_unreadable_values_are_rejected_with_their_exact_text(spark):
    rows = [
        (1, "a", "2026-01-02", "USD 12.30", "compra", "yes", "m"),
        (1, "b", "1700000000", "USD 12.30", "compra", "No", "m"),
        (2, "c", "31/02/2026", " $5 ", None, "N/A", None),
        (3, None, " ayer ", None, None, " S ", None),
        (None, None, "", "1,2,3", None, "?", None),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["card_transactions"])
    found = {tuple(r)[1:] for r in rejected_values(raw, "card_transactions").collect()}
    assert found == {
        ("1", "monto", "USD 12.30", 2),
        ("1", "es_devolucion", "yes", 1),
        ("2", "fecha", "31/02/2026", 1),
        ("3", "fecha", " ayer ", 1),
        (None, "es_devolucion", "?", 1),
    }
    assert rejected_values(raw.limit(0), "card_transactions").isEmpty()


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_quarantine_matches_sql(spark, duck_odd, duck_small, size):
    con = duck_odd if size == "odd" else duck_small
    assert_matches_sql(rejected_value_quarantine(spark, data_dir(size)), con, REJECTED_VALUE_QUARANTINE_SQL)
