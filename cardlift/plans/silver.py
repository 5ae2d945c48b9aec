"""Cleaning jobs: raw tables to the typed, deduplicated, flagged silver layer."""

from __future__ import annotations

import functools
import hashlib
import inspect
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cardlift.operators import cleaning, cohorts
from cardlift.session import output_dir, use_utc
from cardlift.sources.layers import fingerprint, publish_layer_once, read_layer, write_layer
from cardlift.sources.raw import raw_path, read_raw_table, read_raw_tables

# Event tables are written sorted by their time within each file, for row-group skipping on time filters.
TIME_SORT = {"transactions": ["fecha"], "marketing_interactions": ["fecha_contacto"], "cards": ["fecha_emision"]}

# Silver table name for each raw table.
SILVER_NAMES = {
    "bank_customers": "customers",
    "cards": "cards",
    "card_transactions": "transactions",
    "marketing_interactions": "marketing_interactions",
    "merchant_catalog": "merchant_catalog",
}
RAW_NAMES = {silver: raw for raw, silver in SILVER_NAMES.items()}

# Cleaning of each silver table from its raw table and the silver tables it is made from.
CLEANERS = {
    "customers": cleaning.clean_customers,
    "cards": cleaning.clean_cards,
    "transactions": cleaning.clean_transactions,
    "marketing_interactions": cleaning.clean_marketing_interactions,
    "merchant_catalog": cleaning.clean_merchant_catalog,
}


def _silver_schemas() -> dict[str, StructType]:
    """Schemas of the silver tables, derived from the cleaning plans over the raw schemas."""
    S, L, I, B, T, D = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType(), DateType()
    dec = DecimalType(18, 2)

    def schema(*cols):
        return StructType([StructField(n, t, True) for n, t in cols])

    return {
        "customers": schema(("cliente_id", S), ("cedula", S), ("nombre", S), ("fecha_nacimiento", D), ("ciudad", S),
                            ("canal_adquisicion", S), ("estado_cuenta", S), ("fecha_registro", T)),
        "cards": schema(("tarjeta_id", L), ("cliente_id", S), ("tipo", S), ("estado_codigo", I), ("fecha_emision", T),
                        ("fecha_activacion", T), ("is_orphan_customer", B)),
        "transactions": schema(("transaccion_id", L), ("cliente_id", S), ("fecha", T), ("monto", dec), ("tipo_transaccion", S),
                               ("es_devolucion", B), ("comercio_codigo", S), ("is_orphan_customer", B), ("is_uncatalogued_merchant", B)),
        "marketing_interactions": schema(("interaccion_id", L), ("cliente_id", S), ("campana", S), ("canal", S), ("respondio", B),
                                         ("fecha_contacto", T), ("is_orphan_customer", B)),
        "merchant_catalog": schema(("comercio_codigo", S), ("nombre_comercio", S), ("categoria", S)),
    }


SILVER_SCHEMAS = _silver_schemas()

# The snapshot also keeps the per-holder card summary (ownership flags, group, first issues).
SNAPSHOT_SCHEMAS = {
    **SILVER_SCHEMAS,
    "holders": StructType(
        [
            StructField("cliente_id", StringType(), True),
            StructField("has_physical", BooleanType(), True),
            StructField("has_virtual", BooleanType(), True),
            StructField("first_physical_issue", TimestampType(), True),
            StructField("first_virtual_issue", TimestampType(), True),
            StructField("card_group", StringType(), True),
        ]
    ),
}


def silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Lazily cleaned silver tables for a folder of raw tables, computed from the raw text."""
    use_utc(spark)
    return cleaning.clean_tables(read_raw_tables(spark, data_dir))


@functools.lru_cache(maxsize=1)
def _rules_digest() -> str:
    """Digest of the cleaning and ownership rules' source, so a change never reads an old table."""
    from cardlift.functions import parsing, text

    src = "".join(inspect.getsource(m) for m in (parsing, text, cleaning, cohorts))
    return hashlib.sha1(src.encode("utf-8")).hexdigest()[:12]


# Silver tables that another one's flags or summary are made from.
MADE_FROM = {
    "cards": ["customers"],
    "transactions": ["customers", "merchant_catalog"],
    "marketing_interactions": ["customers"],
    "holders": ["cards"],
}


class SilverSnapshot(Mapping):
    """Silver tables by name, as written Parquet; each is cleaned when first asked for.

    Analytics read typed columns, so their filters reach the Parquet scan and the
    raw text is parsed once rather than once per query. Every table is published
    on its own below the shared folder, in one step, under a version made of its raw
    files, its rules and the versions of the tables it is made from. New input in one
    table therefore leaves unrelated ones alone.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = use_utc(spark), data_dir
        self._versions: dict[str, str] = {}

    def __iter__(self):
        return iter(SNAPSHOT_SCHEMAS)

    def __len__(self) -> int:
        return len(SNAPSHOT_SCHEMAS)

    def version(self, name: str) -> str:
        """Digest of everything that a table's rows depend on."""
        if name not in self._versions:
            parts = [_rules_digest(), *map(self.version, MADE_FROM.get(name, []))]
            if name in RAW_NAMES:
                parts.append(fingerprint(self.spark, raw_path(self.data_dir, RAW_NAMES[name])))
            self._versions[name] = hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:20]
        return self._versions[name]

    def __getitem__(self, name: str) -> DataFrame:
        schema = SNAPSHOT_SCHEMAS[name]
        target = output_dir(self.spark, self.data_dir, "silver", name, self.version(name))
        publish_layer_once(self.spark, lambda folder: self._write(name, folder), target)
        return read_layer(self.spark, target, name, schema)

    def _write(self, name: str, folder: str) -> None:
        parents = [self[parent] for parent in MADE_FROM.get(name, [])]
        if name in RAW_NAMES:
            table = CLEANERS[name](read_raw_table(self.spark, self.data_dir, RAW_NAMES[name]), *parents)
        else:
            table = cohorts.holder_summary(*parents)
        write_layer({name: table}, folder, sort_within=TIME_SORT)


def silver_snapshot(spark: SparkSession, data_dir: str) -> SilverSnapshot:
    """The silver tables of a data folder."""
    return SilverSnapshot(spark, data_dir)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customer master."""
    return silver_snapshot(spark, data_dir)["customers"]


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver cards with the orphan-holder flag."""
    return silver_snapshot(spark, data_dir)["cards"]


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transactions with orphan-customer and uncatalogued-merchant flags."""
    return silver_snapshot(spark, data_dir)["transactions"]


def clean_marketing_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver marketing contacts with the orphan-customer flag."""
    return silver_snapshot(spark, data_dir)["marketing_interactions"]


def clean_merchant_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver merchant catalog."""
    return silver_snapshot(spark, data_dir)["merchant_catalog"]


def silver_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning job: publish all five silver tables and report rows in, out and removed.

    The master and the catalog come first, because the other tables take their flags
    from them; those are then cleaned side by side. Tables whose input has not changed
    since they were published are only counted, so a rerun after a stop goes on where
    it ended.
    """
    silver = silver_snapshot(spark, data_dir)
    written = {name: silver[name] for name in ("customers", "merchant_catalog")}
    flagged = [name for name in RAW_NAMES if name not in written]
    for name in flagged:
        silver.version(name)
    with ThreadPoolExecutor(max_workers=len(flagged)) as pool:
        written.update(zip(flagged, pool.map(silver.__getitem__, flagged)))
    parts = []
    for name, df in read_raw_tables(spark, data_dir, spread=False).items():
        parts.append(df.select(F.lit(name).alias("table_name"), F.lit(1).alias("b"), F.lit(0).alias("s")))
        parts.append(written[SILVER_NAMES[name]].select(F.lit(name).alias("table_name"), F.lit(0).alias("b"), F.lit(1).alias("s")))
    report = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(
        F.sum("b").cast("long").alias("bronze_rows"), F.sum("s").cast("long").alias("silver_rows")
    )
    return report.withColumn("rows_removed", F.col("bronze_rows") - F.col("silver_rows"))
