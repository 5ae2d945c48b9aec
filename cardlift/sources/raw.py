"""The raw (bronze) layer: five tables as the source systems sent them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, I = StringType(), LongType(), IntegerType()

# Fixed raw schemas: text for dates, amounts and flags; integer ids.
RAW_SCHEMAS: dict[str, StructType] = {
    "bank_customers": _schema(
        ("cliente_id", S), ("cedula", S), ("nombre", S), ("fecha_nacimiento", S),
        ("ciudad", S), ("canal_adquisicion", S), ("estado_cuenta", S), ("fecha_registro", S),
    ),
    "cards": _schema(
        ("tarjeta_id", L), ("cliente_id", S), ("tipo", S), ("estado_codigo", I),
        ("fecha_emision", S), ("fecha_activacion", S),
    ),
    "card_transactions": _schema(
        ("transaccion_id", L), ("cliente_id", S), ("fecha", S), ("monto", S),
        ("tipo_transaccion", S), ("es_devolucion", S), ("comercio_codigo", S),
    ),
    "marketing_interactions": _schema(
        ("interaccion_id", L), ("cliente_id", S), ("campana", S), ("canal", S),
        ("respondio", S), ("fecha_contacto", S),
    ),
    "merchant_catalog": _schema(("comercio_codigo", S), ("nombre_comercio", S), ("categoria", S)),
}

RAW_TABLES = list(RAW_SCHEMAS)

# Primary key of each raw table, audited but not enforced.
RAW_KEYS = {
    "bank_customers": "cliente_id",
    "cards": "tarjeta_id",
    "card_transactions": "transaccion_id",
    "marketing_interactions": "interaccion_id",
    "merchant_catalog": "comercio_codigo",
}


def raw_path(data_dir: str, name: str) -> str:
    """Location of a raw table below a data folder: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread_scan(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Parsing text dates and amounts is CPU work per row. A table stored as one
    large row group is read by a single task; spreading it round-robin lets
    every core parse. Large inputs already yield many partitions and are left
    untouched, so this adds no shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_raw_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one raw table with its fixed schema (columns in schema order)."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(raw_path(data_dir, name)).select(*schema.fieldNames())
    return spread_scan(df) if spread and name != "merchant_catalog" else df


def read_raw_tables(spark: SparkSession, data_dir: str, spread: bool = True) -> dict[str, DataFrame]:
    """All five raw tables, keyed by table name. Nothing is read until an action runs."""
    return {name: read_raw_table(spark, data_dir, name, spread) for name in RAW_TABLES}
