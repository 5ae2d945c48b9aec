"""Reference SQL (DuckDB dialect) for the quarantine of unreadable values."""

from __future__ import annotations

from cardlift.plans.silver_sql import MISSING, _amount, _boolean, _timestamp


def _rejected(table: str, key: str, column: str, parsed: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS record_id, '{column}' AS column_name, {column} AS raw_value
    FROM {table} WHERE {column} IS NOT NULL AND lower(trim({column}, ' ')) NOT IN {MISSING} AND ({parsed}) IS NULL"""


REJECTED_VALUE_QUARANTINE_SQL = f"""
SELECT table_name, record_id, column_name, raw_value, count(*) AS copies FROM (
{" UNION ALL ".join([
    _rejected("bank_customers", "cliente_id", "fecha_nacimiento", _timestamp("fecha_nacimiento")),
    _rejected("bank_customers", "cliente_id", "fecha_registro", _timestamp("fecha_registro")),
    _rejected("cards", "tarjeta_id", "fecha_emision", _timestamp("fecha_emision")),
    _rejected("cards", "tarjeta_id", "fecha_activacion", _timestamp("fecha_activacion")),
    _rejected("card_transactions", "transaccion_id", "fecha", _timestamp("fecha")),
    _rejected("card_transactions", "transaccion_id", "monto", _amount("monto")),
    _rejected("card_transactions", "transaccion_id", "es_devolucion", _boolean("es_devolucion")),
    _rejected("marketing_interactions", "interaccion_id", "fecha_contacto", _timestamp("fecha_contacto")),
    _rejected("marketing_interactions", "interaccion_id", "respondio", _boolean("respondio")),
])}
) GROUP BY ALL
"""
