"""Quarantine of raw values that cleaning cannot read, for their source to correct and resend."""

from __future__ import annotations

import hashlib
import inspect
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlift.functions import parsing, text
from cardlift.functions.parsing import parse_amount, parse_boolean, parse_mixed_timestamp
from cardlift.functions.text import is_pseudo_null
from cardlift.session import output_dir, use_utc
from cardlift.sources.layers import fingerprint, publish_layer_once, read_layer, write_layer
from cardlift.sources.raw import RAW_KEYS, raw_path, read_raw_table

# Columns that cleaning turns from text into another type, with the parser that it uses.
PARSED_COLUMNS = {
    "bank_customers": {"fecha_nacimiento": parse_mixed_timestamp, "fecha_registro": parse_mixed_timestamp},
    "cards": {"fecha_emision": parse_mixed_timestamp, "fecha_activacion": parse_mixed_timestamp},
    "card_transactions": {"fecha": parse_mixed_timestamp, "monto": parse_amount, "es_devolucion": parse_boolean},
    "marketing_interactions": {"fecha_contacto": parse_mixed_timestamp, "respondio": parse_boolean},
}

QUARANTINE_SCHEMA = "table_name string, record_id string, column_name string, raw_value string, copies bigint"


def rejected_values(raw: DataFrame, table_name: str) -> DataFrame:
    """Values of one raw table that are present but unreadable, counted by record, column and exact text.

    Missing tokens are no rejections. All columns are tested in one pass, and only the
    rejected values are shuffled.
    """
    tested = [
        F.when(
            F.col(name).isNotNull() & ~is_pseudo_null(name) & parse(name).isNull(),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, parse in PARSED_COLUMNS[table_name].items()
    ]
    rejected = raw.select(
        F.lit(table_name).alias("table_name"),
        F.col(RAW_KEYS[table_name]).cast("string").alias("record_id"),
        F.explode(F.array_compact(F.array(*tested))).alias("_rejected"),
    )
    return rejected.groupBy("table_name", "record_id", "_rejected.column_name", "_rejected.raw_value").agg(
        F.count(F.lit(1)).alias("copies")
    )


def rejected_value_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected values of all raw tables to the quarantine table and return it.

    The table is written once for each state of the raw files and of the parsers.
    """
    use_utc(spark)
    rules = "".join(inspect.getsource(module) for module in (parsing, text))
    files = [fingerprint(spark, raw_path(data_dir, name)) for name in PARSED_COLUMNS]
    version = hashlib.sha1("|".join([rules, *files]).encode("utf-8")).hexdigest()[:20]

    def write(folder: str) -> None:
        found = [rejected_values(read_raw_table(spark, data_dir, name), name) for name in PARSED_COLUMNS]
        write_layer({"rejected_values": reduce(DataFrame.unionByName, found)}, folder)

    published = publish_layer_once(spark, write, output_dir(spark, data_dir, "quarantine", version))
    return read_layer(spark, published, "rejected_values", QUARANTINE_SCHEMA)
