"""Readers and writers: raw tables, layer folders, the published ranking and model."""

from cardlift.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw_table, read_raw_tables
from cardlift.sources.layers import read_catalog_table, read_layer, register_table, write_layer

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "read_catalog_table",
    "read_layer",
    "register_table",
    "read_raw_table",
    "read_raw_tables",
    "write_layer",
]
