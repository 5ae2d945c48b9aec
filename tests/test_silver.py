"""Silver tables equal their reference SQL; cleaning is idempotent on the value rules."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cardlift.functions import parse_amount, parse_boolean, parse_mixed_timestamp
from cardlift.functions.text import normalize_card_type, normalize_transaction_type, null_pseudo_missing
from cardlift.plans import evaluation, silver, silver_sql
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("clean_customers", silver_sql.CLEAN_CUSTOMERS_SQL),
    ("clean_cards", silver_sql.CLEAN_CARDS_SQL),
    ("clean_transactions", silver_sql.CLEAN_TRANSACTIONS_SQL),
    ("clean_marketing_interactions", silver_sql.CLEAN_MARKETING_INTERACTIONS_SQL),
    ("clean_merchant_catalog", silver_sql.CLEAN_MERCHANT_CATALOG_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_clean_tables_match_sql_on_odd_rows(spark, duck_odd, name, sql):
    df = getattr(silver, name)(spark, data_dir("odd"))
    assert_matches_sql(df, duck_odd, sql)


def test_value_rules_on_edge_cases(spark):
    rows = [
        (" N/A ", " F ", " Cash  In ", "Sí", "1700000000", "$ 1,234.50"),
        ("", "FÍSICA", "cash-in", "1", "1700000000999", "-$5"),
        ("NaN", "V", None, "N", "03/04/2026", "1,50"),
        ("na", "Metal", "x", "yes", "999999999", "abc"),
        (" x ", None, "y", None, "2026-02-30", "USD 5"),
        ("z", "virtual", "z", " no ", "-1700000000999", "1e3"),
    ]
    df = spark.createDataFrame(rows, "a string, tipo string, tt string, b string, ts string, amt string")
    out = df.select(
        null_pseudo_missing("a").alias("a"),
        normalize_card_type("tipo").alias("tipo"),
        normalize_transaction_type("tt").alias("tt"),
        parse_boolean("b").alias("b"),
        parse_mixed_timestamp("ts").cast("string").alias("ts"),
        parse_amount("amt").cast("string").alias("amt"),
    ).collect()
    assert [r.a for r in out] == [None, None, None, "na", " x ", "z"]
    assert [r.tipo for r in out] == ["fisica", "fisica", "virtual", "metal", None, "virtual"]
    assert [r.tt for r in out] == ["cash_in", "cash-in", None, "x", "y", "z"]
    assert [r.b for r in out] == [True, True, False, None, None, False]
    assert [r.ts for r in out] == [
        "2023-11-14 22:13:20", "2023-11-14 22:13:20", "2026-04-03 00:00:00", None, None, "1916-02-18 01:46:40",
    ]
    assert [r.amt for r in out] == ["1234.50", "-5.00", "150.00", None, None, None]


def test_cleaning_report_counts_and_idempotence(spark, duck_odd):
    report = silver.silver_cleaning_run(spark, data_dir("odd"))
    assert_matches_sql(report, duck_odd, silver_sql.SILVER_CLEANING_REPORT_SQL)
    again = silver.silver_cleaning_run(spark, data_dir("odd"))
    assert sorted(report.collect()) == sorted(again.collect())


def test_flags_never_change_row_counts(spark):
    tables = silver.silver_tables(spark, data_dir("odd"))
    cards = tables["cards"]
    assert cards.count() == cards.drop("is_orphan_customer").distinct().count()
    assert cards.where(F.col("is_orphan_customer").isNull()).count() == 0


def test_declared_silver_schemas_match_the_cleaning_plans(spark):
    tables = silver.silver_tables(spark, data_dir("odd"))
    for name, schema in silver.SILVER_SCHEMAS.items():
        got = [(f.name, f.dataType.simpleString()) for f in tables[name].schema.fields]
        assert got == [(f.name, f.dataType.simpleString()) for f in schema.fields], name


def test_published_silver_equals_direct_cleaning(spark):
    published = silver.silver_snapshot(spark, data_dir("odd"))
    direct = silver.silver_tables(spark, data_dir("odd"))
    for name in silver.SILVER_SCHEMAS:
        assert published[name].exceptAll(direct[name]).count() == 0, name
        assert direct[name].exceptAll(published[name]).count() == 0, name


def test_a_card_query_neither_needs_nor_cleans_transactions(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    for table in ("bank_customers", "cards"):
        source = os.path.join(data_dir("odd"), f"{table}.parquet")
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, folder / f"{table}.parquet")
    assert evaluation.card_ownership(spark, str(folder)).count() > 0


def test_versions_follow_only_the_tables_a_table_is_made_from(spark, tmp_path):
    nested = tmp_path / "cards.parquet" / "2026"
    nested.mkdir(parents=True)
    for table in ("bank_customers", "merchant_catalog", "card_transactions"):
        (tmp_path / f"{table}.parquet").write_bytes(b"one")
    (nested / "part.parquet").write_bytes(b"one")
    names = ("customers", "cards", "transactions", "holders")
    before = {n: silver.silver_snapshot(spark, str(tmp_path)).version(n) for n in names}
    # A file in a nested folder, rewritten at the same size a minute later.
    (nested / "part.parquet").write_bytes(b"two")
    stamp = os.stat(nested / "part.parquet").st_mtime + 60
    os.utime(nested / "part.parquet", (stamp, stamp))
    after = {n: silver.silver_snapshot(spark, str(tmp_path)).version(n) for n in names}
    assert {n for n in names if before[n] != after[n]} == {"cards", "holders"}


def test_snapshot_holder_summary_equals_aggregating_the_cards(spark):
    from cardlift.operators.cohorts import holder_summary

    snap = silver.silver_snapshot(spark, data_dir("odd"))
    direct = holder_summary(snap["cards"]).select(*snap["holders"].columns)
    assert snap["holders"].exceptAll(direct).count() == 0
    assert direct.exceptAll(snap["holders"]).count() == 0
