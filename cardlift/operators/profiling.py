"""Data-quality profiles of raw tables: nulls, tokens, keys, orphans, spellings, castability.

Wide per-column statistics are computed from a long (column, value) form
grouped by value first, so a value repeated in a third of all rows is
collapsed by partial aggregation before any shuffle and exact distinct
counts need no per-column expansion of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardlift.functions.text import PSEUDO_NULL_TOKENS, strip_lower


def value_frequencies(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, rows) for each column and distinct value; null is a value."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    long = df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: type, real nulls, pseudo-null tokens, null %, distinct non-null values."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    freq = value_frequencies(df, df.columns)
    token = strip_lower(F.col("value")).isin(PSEUDO_NULL_TOKENS) & F.col("column_name").isin(strings) if strings else F.lit(False)
    per = freq.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("value").isNotNull() & token, F.col("rows")).otherwise(0)).alias("pseudo_null_count"),
        F.count("value").alias("distinct_count"),
        F.sum("rows").alias("_rows"),
    )
    type_map = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
    # Columns of an empty table have no values, but still their row.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    per = names.join(per, "column_name", "left").fillna(0, ["null_count", "pseudo_null_count", "distinct_count"])
    return per.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.element_at(type_map, F.col("column_name")).alias("data_type"),
        F.col("null_count").cast("long"),
        F.col("pseudo_null_count").cast("long"),
        F.bround(F.lit(100.0) * F.col("null_count") / F.col("_rows"), 2).alias("null_pct"),
        F.col("distinct_count").cast("long"),
    )


def rows_per_distinct_row(df: DataFrame) -> DataFrame:
    """Each distinct row (nulls equal to nulls) with its number of copies in ``_n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def count_duplicates(per_row: DataFrame, table: str) -> DataFrame:
    """Rows minus distinct rows: copies beyond the first of each row, from rows_per_distinct_row."""
    copies = F.coalesce(F.sum(F.col("_n") - F.lit(1)), F.lit(0)).cast("long")
    return per_row.agg(copies.alias("duplicate_rows")).select(F.lit(table).alias("table_name"), "duplicate_rows")


def key_audit(per_row: DataFrame, table: str, key: str) -> DataFrame:
    """Rows, distinct keys, and rows sharing a key, before and after removing repeated rows.

    ``per_row`` is that of rows_per_distinct_row, so one aggregate by key counts both the
    raw rows and the distinct ones. Null keys form one group.
    """
    per_key = per_row.groupBy(F.col(key).alias("_k")).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_m"))
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count("_k").cast("long").alias("unique_keys"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)), F.lit(0)).cast("long").alias("duplicate_key_rows"),
        F.coalesce(F.sum(F.when(F.col("_m") > 1, F.col("_m")).otherwise(0)), F.lit(0)).cast("long").alias(
            "duplicate_key_rows_after_dedup"
        ),
    )


def child_key_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows per child key value (null included) with whether a non-null parent has that value."""
    per_key = child.groupBy(F.col(child_col).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_col).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    matched = parents.withColumn("_has_parent", F.lit(True))
    return per_key.join(matched, "key_value", "left").withColumn("has_parent", F.coalesce("_has_parent", F.lit(False))).drop("_has_parent")


def column_values(df: DataFrame, table: str, values: dict[str, Column]) -> DataFrame:
    """(table_name, column_name, raw_value): one row per row and entry of ``values``, all in one pass."""
    entries = [F.struct(F.lit(name).alias("column_name"), value.alias("raw_value")) for name, value in values.items()]
    return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*entries)).alias("_v")).select("table_name", "_v.*")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
