"""Profiling reports over the raw tables and the cleaned domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlift.functions.parsing import is_plain_amount, is_plain_date_text
from cardlift.functions.text import strip_lower
from cardlift.operators import profiling as prof
from cardlift.operators import stats
from cardlift.plans.context import Run
from cardlift.session import output_dir
from cardlift.sources.layers import write_layer
from cardlift.sources.raw import RAW_KEYS, RAW_TABLES

# Child references of the raw data: (child table, child column, parent table, parent column).
RELATIONS = [
    ("cards", "cliente_id", "bank_customers", "cliente_id"),
    ("card_transactions", "cliente_id", "bank_customers", "cliente_id"),
    ("marketing_interactions", "cliente_id", "bank_customers", "cliente_id"),
    ("card_transactions", "comercio_codigo", "merchant_catalog", "comercio_codigo"),
]
# Raw categorical columns whose spellings are profiled.
CATEGORY_COLUMNS = [
    ("bank_customers", "ciudad"), ("bank_customers", "canal_adquisicion"), ("bank_customers", "estado_cuenta"),
    ("cards", "tipo"), ("card_transactions", "tipo_transaccion"), ("card_transactions", "es_devolucion"),
    ("marketing_interactions", "campana"), ("marketing_interactions", "canal"), ("marketing_interactions", "respondio"),
    ("merchant_catalog", "categoria"),
]
# Raw text columns holding dates, and the one holding amounts.
DATE_COLUMNS = [
    ("bank_customers", "fecha_nacimiento"), ("bank_customers", "fecha_registro"), ("cards", "fecha_emision"),
    ("cards", "fecha_activacion"), ("card_transactions", "fecha"), ("marketing_interactions", "fecha_contacto"),
]
AMOUNT_COLUMNS = [("card_transactions", "monto")]
# Cleaned categorical and flag columns whose domains are listed, per silver table.
SILVER_VALUE_COLUMNS = [
    ("clean_customers", "customers", ["ciudad", "canal_adquisicion", "estado_cuenta"]),
    ("clean_cards", "cards", ["tipo"]),
    ("clean_transactions", "transactions", ["tipo_transaccion", "es_devolucion", "is_orphan_customer", "is_uncatalogued_merchant"]),
    ("clean_marketing_interactions", "marketing_interactions", ["campana", "canal", "respondio"]),
    ("clean_merchant_catalog", "merchant_catalog", ["categoria"]),
]
# Dated columns of the cleaned tables.
SILVER_TIME_COLUMNS = [
    ("clean_customers", "customers", "fecha_registro"), ("clean_cards", "cards", "fecha_emision"),
    ("clean_cards", "cards", "fecha_activacion"), ("clean_transactions", "transactions", "fecha"),
    ("clean_marketing_interactions", "marketing_interactions", "fecha_contacto"),
]
AMOUNT_PERCENTILES = [0.5, 0.75, 0.9, 0.95, 0.99, 0.995]


def table_overview(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Row and column count of each raw table."""
    raw = (run or Run(spark, data_dir)).raw
    return prof.union_all(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows", F.lit(len(df.columns)).cast("long").alias("columns")) for t, df in raw.items()]
    )


def column_profile(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Per raw column: type, nulls, pseudo-null tokens, null %, distinct values."""
    raw = (run or Run(spark, data_dir)).raw
    return prof.union_all([prof.column_profile(df, t) for t, df in raw.items()])


def duplicate_row_counts(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Exact repeated rows per raw table."""
    run = run or Run(spark, data_dir)
    return prof.union_all([prof.count_duplicates(_row_copies(run, t), t) for t in RAW_TABLES])


def key_audit(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Primary key audit of each raw table before and after removing repeated rows."""
    run = run or Run(spark, data_dir)
    return prof.union_all([prof.key_audit(_row_copies(run, t), t, RAW_KEYS[t]) for t in RAW_TABLES])


def _row_copies(run: Run, table: str) -> DataFrame:
    """Distinct raw rows with their copy counts; shared by duplicate, key and national-id reports."""
    return run.reuse(f"row_copies:{table}", lambda: prof.rows_per_distinct_row(run.raw[table]))


def _relations(run: Run):
    """Rows per child key with a parent flag, for each reference.

    One profiling job reads them for three reports, so a shared run
    checkpoints them once: tables of distinct keys, far smaller than the rows.
    """
    raw = run.raw
    return run.reuse(
        "child_keys",
        lambda: [
            (child, ccol, parent, prof.child_key_counts(raw[child], ccol, raw[parent], pcol))
            for child, ccol, parent, pcol in RELATIONS
        ],
    )


def orphan_key_summary(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Distinct child keys without a parent and their share, per reference."""
    parts = []
    for child, ccol, parent, keys in _relations((run or Run(spark, data_dir))):
        known = F.col("key_value").isNotNull()
        agg = keys.agg(
            F.count_if(known).alias("child_keys"), F.count_if(known & ~F.col("has_parent")).alias("orphan_keys")
        )
        parts.append(
            agg.select(
                F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), F.lit(parent).alias("parent_table"),
                "child_keys", "orphan_keys",
                F.when(F.col("child_keys") > 0, F.bround(F.lit(100.0) * F.col("orphan_keys") / F.col("child_keys"), 2)).alias("orphan_pct"),
            )
        )
    return prof.union_all(parts)


def orphan_key_values(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Every unmatched child key with its row count."""
    parts = []
    for child, ccol, _, keys in _relations((run or Run(spark, data_dir))):
        parts.append(
            keys.where(F.col("key_value").isNotNull() & ~F.col("has_parent")).select(
                F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), "key_value", F.col("rows").cast("long")
            )
        )
    return prof.union_all(parts)


def orphan_row_share(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Child rows whose reference is null or unmatched, and their share."""
    parts = []
    for child, ccol, _, keys in _relations((run or Run(spark, data_dir))):
        agg = keys.agg(F.sum("rows").alias("rows"), F.sum(F.when(~F.col("has_parent"), F.col("rows")).otherwise(0)).alias("orphan_rows"))
        parts.append(
            agg.select(
                F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.when(F.col("rows") > 0, F.bround(F.lit(100.0) * F.col("orphan_rows") / F.col("rows"), 2)).alias("orphan_pct"),
            )
        )
    return prof.union_all(parts)


def _shared_cedulas(run: Run) -> tuple[DataFrame, DataFrame]:
    rows = _row_copies(run, "bank_customers").drop("_n")
    per = rows.where(F.col("cedula").isNotNull()).groupBy("cedula").agg(F.count_distinct("cliente_id").alias("n"))
    return rows, per.where(F.col("n") > 1)


def shared_national_ids(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Histogram of distinct customer ids per national id, over shared national ids."""
    _, shared = _shared_cedulas((run or Run(spark, data_dir)))
    return shared.groupBy(F.col("n").cast("long").alias("ids_per_cedula")).agg(F.count(F.lit(1)).alias("cedulas"))


def conflicting_customer_records(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Raw customer rows behind shared national ids, ordered by national id, registration text, id."""
    rows, shared = _shared_cedulas((run or Run(spark, data_dir)))
    out = rows.join(shared.select("cedula"), "cedula", "left_semi")
    order = ["cedula", "fecha_registro", "cliente_id", "nombre", "fecha_nacimiento", "ciudad", "canal_adquisicion", "estado_cuenta"]
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in order]).select(*rows.columns)


def _by_table(columns: list[tuple[str, str]]) -> dict[str, list[str]]:
    """The column names of each table, for reports that read a table once for all of them."""
    found: dict[str, list[str]] = {}
    for table, column in columns:
        found.setdefault(table, []).append(column)
    return found


def _spellings(run: Run) -> DataFrame:
    """Rows per table, category column and raw spelling; one shared aggregate over one scan of each table."""
    return run.reuse("spellings", lambda: prof.union_all([
        prof.column_values(run.raw[t], t, {c: F.col(c) for c in columns}) for t, columns in _by_table(CATEGORY_COLUMNS).items()
    ]).groupBy("table_name", "column_name", F.col("raw_value").alias("original_value")).agg(F.count(F.lit(1)).alias("rows")))


def category_cardinality(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Distinct raw spellings before and after stripping outer whitespace and lower-casing."""
    found = _spellings(run or Run(spark, data_dir)).groupBy("table_name", "column_name").agg(
        F.count("original_value").alias("original_unique"), F.count_distinct(strip_lower("original_value")).alias("normalized_unique")
    )
    listed = spark.createDataFrame(CATEGORY_COLUMNS, "table_name string, column_name string")
    return listed.join(found, ["table_name", "column_name"], "left").na.fill(0)


def _failures(run: Run) -> DataFrame:
    """(table_name, column_name, raw_value) of every present value failing a plain conversion."""
    return run.reuse("failures", lambda: _failing_values(run))


def _failing_values(run: Run) -> DataFrame:
    tests = {column: test for columns, test in ((DATE_COLUMNS, is_plain_date_text), (AMOUNT_COLUMNS, is_plain_amount)) for column in columns}
    return prof.union_all([
        prof.column_values(run.raw[t], t, {c: F.when(~tests[t, c](F.col(c)), F.col(c)) for c in columns})
        for t, columns in _by_table(DATE_COLUMNS + AMOUNT_COLUMNS).items()
    ]).where("raw_value IS NOT NULL")


def castability_audit(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Present raw date and amount values that fail a plain conversion, per column."""
    run = (run or Run(spark, data_dir))
    fails = _failures(run).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("invalid_values"))
    cols = spark.createDataFrame(DATE_COLUMNS + AMOUNT_COLUMNS, "table_name string, column_name string")
    return cols.join(fails, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("invalid_values", F.lit(0)).cast("long").alias("invalid_values")
    )


def top_uncastable_values(spark: SparkSession, data_dir: str, k: int = 10, run: Run | None = None) -> DataFrame:
    """The k most frequent failing raw values per date or amount column.

    ``row_number() <= k`` lets Spark keep only the top k of each column in
    every partition before the shuffle (a window group limit), so no task
    holds all failing values of a column.
    """
    counts = _failures((run or Run(spark, data_dir))).groupBy("table_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    rank = F.row_number().over(Window.partitionBy("table_name", "column_name").orderBy(F.col("rows").desc(), F.col("raw_value").asc()))
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("table_name", "column_name", F.col("rank").cast("int"), "raw_value", F.col("rows").cast("long"))


def silver_value_frequencies(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Frequency of every cleaned categorical and flag value, null included."""
    silver = (run or Run(spark, data_dir)).silver
    parts = []
    for name, key, cols in SILVER_VALUE_COLUMNS:
        freq = prof.value_frequencies(silver[key], cols)
        parts.append(freq.select(F.lit(name).alias("table_name"), "column_name", "value", F.col("rows").cast("long")))
    return prof.union_all(parts)


def category_variant_map(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Raw spellings with their stripped lower-case form and counts."""
    normalized = F.coalesce(strip_lower("original_value"), F.lit("<null>")).alias("normalized_value")
    return _spellings(run or Run(spark, data_dir)).select("table_name", "column_name", "original_value", normalized, "rows")


def amount_distribution(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Distribution of cleaned signed amounts with high percentiles, exact, by a distributed sort."""
    tx = (run or Run(spark, data_dir)).transactions.where(F.col("monto").isNotNull()).select(F.col("monto").cast("double").alias("monto"))
    names = ["p50", "p75", "p90", "p95", "p99", "p995"]
    moments = tx.agg(
        F.count(F.lit(1)).alias("n"), F.avg("monto").alias("mean"), F.stddev_samp("monto").alias("std"),
        F.min("monto").alias("min"), F.max("monto").alias("max"),
    )
    pct = stats.exact_quantiles(tx, "monto", AMOUNT_PERCENTILES, names=names)
    return stats.merge_rows([moments, pct]).select("n", "mean", "std", "min", *names, "max")


def approximate_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000, run: Run | None = None) -> DataFrame:
    """Approximate amount percentiles per transaction type (rank error at most n / accuracy)."""
    tx = (run or Run(spark, data_dir)).transactions.where(F.col("monto").isNotNull())
    v = F.col("monto").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return tx.groupBy("tipo_transaccion").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "tipo_transaccion", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def card_type_status_crosstab(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Cleaned card type by status code with totals."""
    cards = (run or Run(spark, data_dir)).cards
    out = stats.crosstab_with_margins(cards, F.col("tipo"), F.col("estado_codigo"), "cards")
    return out.select(F.col("_a").alias("tipo"), F.col("_b").alias("estado_codigo"), "cards")


def refund_sign_crosstab(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Negative amounts against the refund flag with totals."""
    tx = (run or Run(spark, data_dir)).transactions.where(F.col("es_devolucion").isNotNull())
    neg = F.when(F.coalesce(F.col("monto") < 0, F.lit(False)), F.lit("true")).otherwise(F.lit("false"))
    out = stats.crosstab_with_margins(tx, neg, F.col("es_devolucion").cast("string"), "rows", ("true", "false"), ("true", "false"))
    return out.select(F.col("_a").alias("is_negative"), F.col("_b").alias("es_devolucion"), "rows")


def activation_null_rate_by_type(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Per card type: cards with and without an activation time and the missing %."""
    cards = (run or Run(spark, data_dir)).cards.where(F.col("tipo").isNotNull())
    out = cards.groupBy("tipo").agg(
        F.count(F.lit(1)).alias("total_cards"),
        F.count_if(F.col("fecha_activacion").isNull()).alias("without_activation"),
        F.count_if(F.col("fecha_activacion").isNotNull()).alias("with_activation"),
    )
    return out.withColumn("missing_pct", F.bround(F.lit(100.0) * F.col("without_activation") / F.col("total_cards"), 2))


def amount_audit_by_type(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Per transaction type: count, amount range, negatives, refunds and both shares."""
    tx = (run or Run(spark, data_dir)).transactions.where(F.col("tipo_transaccion").isNotNull())
    out = tx.groupBy("tipo_transaccion").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("monto").alias("min_amount"),
        F.max("monto").alias("max_amount"),
        F.count_if(F.coalesce(F.col("monto") < 0, F.lit(False))).alias("negative_amounts"),
        F.count_if(F.coalesce(F.col("es_devolucion"), F.lit(False))).alias("refunds"),
    )
    return out.withColumns(
        {
            "negative_pct": F.col("negative_amounts") / F.col("transactions"),
            "refund_pct": F.col("refunds") / F.col("transactions"),
        }
    )


def table_time_spans(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Rows, timed rows, distinct customers, first and last time per dated silver column."""
    silver = (run or Run(spark, data_dir)).silver
    parts = []
    for name, key, col in SILVER_TIME_COLUMNS:
        t = F.col(col)
        parts.append(
            silver[key].agg(
                F.count(F.lit(1)).alias("rows"), F.count(t).alias("timed_rows"), F.count_distinct("cliente_id").alias("entities"),
                F.min(t).alias("first_time"), F.max(t).alias("last_time"),
            ).select(F.lit(name).alias("table_name"), F.lit(col).alias("time_column"), "rows", "timed_rows", "entities", "first_time", "last_time")
        )
    return prof.union_all(parts)


def never_activated_cards(spark: SparkSession, data_dir: str, run: Run | None = None) -> DataFrame:
    """Cleaned cards without an activation time."""
    cards = (run or Run(spark, data_dir)).cards
    return cards.where(F.col("fecha_activacion").isNull()).select("tarjeta_id", "cliente_id", "tipo", "estado_codigo", "fecha_emision")


REPORTS = {
    "table_overview": table_overview,
    "column_profile": column_profile,
    "duplicate_row_counts": duplicate_row_counts,
    "key_audit": key_audit,
    "orphan_key_summary": orphan_key_summary,
    "orphan_key_values": orphan_key_values,
    "orphan_row_share": orphan_row_share,
    "shared_national_ids": shared_national_ids,
    "conflicting_customer_records": conflicting_customer_records,
    "category_cardinality": category_cardinality,
    "castability_audit": castability_audit,
    "top_uncastable_values": top_uncastable_values,
    "category_variant_map": category_variant_map,
    "amount_distribution": amount_distribution,
}


def run_profiling(spark: SparkSession, data_dir: str, report_dir: str) -> DataFrame:
    """Write every raw profiling report as a Parquet table; return rows written per report.

    The reports share one set of inputs; their writes run concurrently.
    """
    run = Run(spark, data_dir, shared=True)
    write_layer({name: fn(spark, data_dir, run=run) for name, fn in REPORTS.items()}, report_dir)
    parts = [
        spark.read.parquet(f"{report_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.col("rows").cast("long"), F.lit(f"{report_dir}/{name}").alias("path")
        )
        for name in REPORTS
    ]
    return prof.union_all(parts)


def raw_profiling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profiling job over the raw tables, publishing below the shared folder."""
    return run_profiling(spark, data_dir, output_dir(spark, data_dir, "profiling"))
