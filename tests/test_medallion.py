"""The catalog run: same tables however the raw rows are spread over files, nothing appended, no silent gaps."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from cardlift.plans import medallion, silver, targeting
from cardlift.sources.raw import RAW_TABLES
from tests.conftest import data_dir


def test_catalog_holds_every_layer_and_reruns_append_nothing(spark, tmp_path):
    expected = {("gold", "customer_targeting"): targeting.targeting_run(spark, data_dir("odd")).count()}
    for name in RAW_TABLES:
        raw = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
        expected["bronze", name] = raw.count()
        # Half of the rows lie in a nested folder.
        for part, half in zip(("", "/2026/05"), raw.randomSplit([0.5, 0.5], seed=1)):
            half.write.mode("append").parquet(f"{tmp_path}/{name}.parquet{part}")
    for table in ("customers", "cards", "transactions", "marketing_interactions", "merchant_catalog"):
        expected["silver", f"clean_{table}"] = getattr(silver, f"clean_{table}")(spark, data_dir("odd")).count()
    for _ in range(2):
        report = medallion.medallion_catalog_run(spark, str(tmp_path)).collect()
        assert {(r.layer, r.table_name): r.rows for r in report} == expected
    assert all(r["columns"] == len(spark.table(f"{r.layer}.{r.table_name}").columns) for r in report)


def test_raw_table_without_files_fails(spark, tmp_path):
    for name in RAW_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
    with pytest.raises(AnalysisException):
        medallion.medallion_catalog_run(spark, str(tmp_path))
