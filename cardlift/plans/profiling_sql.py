"""Reference SQL (DuckDB) for the profiling reports, over the raw tables as views."""

from __future__ import annotations

from cardlift.plans.silver_sql import with_silver
from cardlift.sources.raw import RAW_KEYS, RAW_SCHEMAS, RAW_TABLES

RELATIONS = [
    ("cards", "cliente_id", "bank_customers", "cliente_id"),
    ("card_transactions", "cliente_id", "bank_customers", "cliente_id"),
    ("marketing_interactions", "cliente_id", "bank_customers", "cliente_id"),
    ("card_transactions", "comercio_codigo", "merchant_catalog", "comercio_codigo"),
]
CATEGORY_COLUMNS = [
    ("bank_customers", "ciudad"), ("bank_customers", "canal_adquisicion"), ("bank_customers", "estado_cuenta"),
    ("cards", "tipo"), ("card_transactions", "tipo_transaccion"), ("card_transactions", "es_devolucion"),
    ("marketing_interactions", "campana"), ("marketing_interactions", "canal"), ("marketing_interactions", "respondio"),
    ("merchant_catalog", "categoria"),
]
DATE_COLUMNS = [
    ("bank_customers", "fecha_nacimiento"), ("bank_customers", "fecha_registro"), ("cards", "fecha_emision"),
    ("cards", "fecha_activacion"), ("card_transactions", "fecha"), ("marketing_interactions", "fecha_contacto"),
]
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SPARK_TYPE_NAMES = {"StringType()": "string", "LongType()": "bigint", "IntegerType()": "int"}


def strip(v: str) -> str:
    return f"regexp_replace({v}, '^{WS}+|{WS}+$', '', 'g')"


def _date_ok(c: str) -> str:
    v = strip(c)
    return f"""coalesce(
      (regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
   OR (regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL)
   OR (regexp_matches({v}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') AND try_strptime({v}, '%d/%m/%Y %H:%M:%S') IS NOT NULL)
   OR (regexp_matches({v}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') AND try_strptime({v}, '%d/%m/%Y') IS NOT NULL)
   OR (regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?$') AND try_strptime(regexp_replace({v}, 'Z$', ''), '%Y-%m-%dT%H:%M:%S') IS NOT NULL),
   false)"""


def _amount_ok(c: str) -> str:
    return f"coalesce(regexp_matches({strip(c)}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false)"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TABLE_OVERVIEW_SQL = _union(
    [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST({len(RAW_SCHEMAS[t])} AS BIGINT) AS columns FROM {t}" for t in RAW_TABLES]
)

COLUMN_PROFILE_SQL = _union(
    [
        f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{SPARK_TYPE_NAMES[repr(f.dataType)]}' AS data_type,
       CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count,
       CAST({f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND lower({strip(f.name)}) IN ('', 'nan', 'null', 'none', 'n/a'))" if repr(f.dataType) == "StringType()" else "0"} AS BIGINT) AS pseudo_null_count,
       round_even(100.0 * count(*) FILTER (WHERE {f.name} IS NULL) / count(*), 2) AS null_pct,
       CAST(count(DISTINCT {f.name}) AS BIGINT) AS distinct_count
FROM {t}"""
        for t in RAW_TABLES
        for f in RAW_SCHEMAS[t].fields
    ]
)

DUPLICATE_ROW_COUNTS_SQL = _union(
    [f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows" for t in RAW_TABLES]
)

KEY_AUDIT_SQL = _union(
    [
        f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT {k}) FROM {t}) AS BIGINT) AS unique_keys,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY 1) WHERE n > 1) AS BIGINT) AS duplicate_key_rows,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT {k}, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY 1) WHERE n > 1) AS BIGINT) AS duplicate_key_rows_after_dedup"""
        for t, k in RAW_KEYS.items()
    ]
)

ORPHAN_KEY_SUMMARY_SQL = _union(
    [
        f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, CAST(count(*) AS BIGINT) AS child_keys,
       CAST(count(*) FILTER (WHERE NOT has_parent) AS BIGINT) AS orphan_keys,
       CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE NOT has_parent) / count(*), 2) END AS orphan_pct
FROM (SELECT DISTINCT {cc} AS v, {cc} IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) AS has_parent FROM {c} WHERE {cc} IS NOT NULL) x"""
        for c, cc, p, pc in RELATIONS
    ]
)

ORPHAN_KEY_VALUES_SQL = _union(
    [
        f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, {cc} AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {cc}"""
        for c, cc, p, pc in RELATIONS
    ]
)

ORPHAN_ROW_SHARE_SQL = _union(
    [
        f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {cc} IS NULL OR {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE {cc} IS NULL OR {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) / count(*), 2) END AS orphan_pct
FROM {c}"""
        for c, cc, p, pc in RELATIONS
    ]
)

_SHARED = """
rows_d AS (SELECT DISTINCT * FROM bank_customers),
shared AS (SELECT cedula, count(DISTINCT cliente_id) AS n FROM rows_d WHERE cedula IS NOT NULL GROUP BY 1 HAVING count(DISTINCT cliente_id) > 1)
"""

SHARED_NATIONAL_IDS_SQL = f"WITH {_SHARED} SELECT CAST(n AS BIGINT) AS ids_per_cedula, CAST(count(*) AS BIGINT) AS cedulas FROM shared GROUP BY 1"

CONFLICTING_CUSTOMER_RECORDS_SQL = f"""WITH {_SHARED}
SELECT cliente_id, cedula, nombre, fecha_nacimiento, ciudad, canal_adquisicion, estado_cuenta, fecha_registro
FROM rows_d WHERE cedula IN (SELECT cedula FROM shared)
ORDER BY cedula NULLS LAST, fecha_registro NULLS LAST, cliente_id NULLS LAST, nombre NULLS LAST, fecha_nacimiento NULLS LAST,
         ciudad NULLS LAST, canal_adquisicion NULLS LAST, estado_cuenta NULLS LAST"""

CATEGORY_CARDINALITY_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS original_unique, CAST(count(DISTINCT lower({strip(c)})) AS BIGINT) AS normalized_unique FROM {t}"
        for t, c in CATEGORY_COLUMNS
    ]
)

_FAILURES = "failures AS (" + _union(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value FROM {t} WHERE {c} IS NOT NULL AND NOT {_date_ok(c)}" for t, c in DATE_COLUMNS]
    + [f"SELECT 'card_transactions' AS table_name, 'monto' AS column_name, monto AS raw_value FROM card_transactions WHERE monto IS NOT NULL AND NOT {_amount_ok('monto')}"]
) + ")"

CASTABILITY_AUDIT_SQL = f"""WITH {_FAILURES}
SELECT c.table_name, c.column_name, CAST(coalesce(f.n, 0) AS BIGINT) AS invalid_values
FROM (VALUES {', '.join(f"('{t}', '{c}')" for t, c in DATE_COLUMNS + [('card_transactions', 'monto')])}) c(table_name, column_name)
LEFT JOIN (SELECT table_name, column_name, count(*) AS n FROM failures GROUP BY 1, 2) f
  ON f.table_name = c.table_name AND f.column_name = c.column_name"""

TOP_UNCASTABLE_VALUES_SQL = f"""WITH {_FAILURES}
SELECT table_name, column_name, CAST(rank AS INTEGER) AS rank, raw_value, CAST(rows AS BIGINT) AS rows FROM (
  SELECT table_name, column_name, raw_value, rows,
         row_number() OVER (PARTITION BY table_name, column_name ORDER BY rows DESC, raw_value) AS rank
  FROM (SELECT table_name, column_name, raw_value, count(*) AS rows FROM failures GROUP BY 1, 2, 3) c
) r WHERE rank <= 10"""

CATEGORY_VARIANT_MAP_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS original_value, coalesce(lower({strip(c)}), '<null>') AS normalized_value, CAST(count(*) AS BIGINT) AS rows FROM {t} GROUP BY {c}"
        for t, c in CATEGORY_COLUMNS
    ]
)

_SILVER_VALUES = [
    ("clean_customers", ["ciudad", "canal_adquisicion", "estado_cuenta"]),
    ("clean_cards", ["tipo"]),
    ("clean_transactions", ["tipo_transaccion", "es_devolucion", "is_orphan_customer", "is_uncatalogued_merchant"]),
    ("clean_marketing_interactions", ["campana", "canal", "respondio"]),
    ("clean_merchant_catalog", ["categoria"]),
]

SILVER_VALUE_FREQUENCIES_SQL = with_silver(
    _union(
        [
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows FROM {t} GROUP BY {c}"
            for t, cols in _SILVER_VALUES
            for c in cols
        ]
    )
)

AMOUNT_DISTRIBUTION_SQL = with_silver(
    """SELECT CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95,
       quantile_cont(v, 0.99) AS p99, quantile_cont(v, 0.995) AS p995, max(v) AS max
FROM (SELECT CAST(monto AS DOUBLE) AS v FROM clean_transactions WHERE monto IS NOT NULL) x"""
)


def _crosstab(source: str, a: str, b: str, out: str) -> str:
    return with_silver(
        f"""SELECT ga.a AS {a}, gb.b AS {b}, CAST(coalesce(c.n, 0) AS BIGINT) AS {out}
FROM (SELECT DISTINCT a FROM base UNION ALL SELECT 'All') ga(a)
CROSS JOIN (SELECT DISTINCT b FROM base UNION ALL SELECT 'All') gb(b)
LEFT JOIN (
  SELECT a, b, count(*) AS n FROM base GROUP BY 1, 2
  UNION ALL SELECT a, 'All', count(*) FROM base GROUP BY a
  UNION ALL SELECT 'All', b, count(*) FROM base GROUP BY b
  UNION ALL SELECT 'All', 'All', count(*) FROM base
) c ON c.a = ga.a AND c.b = gb.b""",
        f"base AS ({source})",
    )


CARD_TYPE_STATUS_CROSSTAB_SQL = _crosstab(
    "SELECT tipo AS a, CAST(estado_codigo AS VARCHAR) AS b FROM clean_cards WHERE tipo IS NOT NULL AND estado_codigo IS NOT NULL",
    "tipo", "estado_codigo", "cards",
)

REFUND_SIGN_CROSSTAB_SQL = _crosstab(
    "SELECT CASE WHEN coalesce(monto < 0, false) THEN 'true' ELSE 'false' END AS a, CAST(es_devolucion AS VARCHAR) AS b FROM clean_transactions WHERE es_devolucion IS NOT NULL",
    "is_negative", "es_devolucion", "rows",
)

ACTIVATION_NULL_RATE_BY_TYPE_SQL = with_silver(
    """SELECT tipo, CAST(count(*) AS BIGINT) AS total_cards, CAST(count(*) FILTER (WHERE fecha_activacion IS NULL) AS BIGINT) AS without_activation,
       CAST(count(fecha_activacion) AS BIGINT) AS with_activation,
       round_even(100.0 * count(*) FILTER (WHERE fecha_activacion IS NULL) / count(*), 2) AS missing_pct
FROM clean_cards WHERE tipo IS NOT NULL GROUP BY 1"""
)

AMOUNT_AUDIT_BY_TYPE_SQL = with_silver(
    """SELECT tipo_transaccion, CAST(count(*) AS BIGINT) AS transactions, min(monto) AS min_amount, max(monto) AS max_amount,
       CAST(count(*) FILTER (WHERE monto < 0) AS BIGINT) AS negative_amounts, CAST(count(*) FILTER (WHERE es_devolucion) AS BIGINT) AS refunds,
       count(*) FILTER (WHERE monto < 0) / count(*)::DOUBLE AS negative_pct, count(*) FILTER (WHERE es_devolucion) / count(*)::DOUBLE AS refund_pct
FROM clean_transactions WHERE tipo_transaccion IS NOT NULL GROUP BY 1"""
)

TABLE_TIME_SPANS_SQL = with_silver(
    _union(
        [
            f"SELECT '{t}' AS table_name, '{c}' AS time_column, CAST(count(*) AS BIGINT) AS rows, CAST(count({c}) AS BIGINT) AS timed_rows, CAST(count(DISTINCT cliente_id) AS BIGINT) AS entities, min({c}) AS first_time, max({c}) AS last_time FROM {t}"
            for t, c in [
                ("clean_customers", "fecha_registro"), ("clean_cards", "fecha_emision"), ("clean_cards", "fecha_activacion"),
                ("clean_transactions", "fecha"), ("clean_marketing_interactions", "fecha_contacto"),
            ]
        ]
    )
)

NEVER_ACTIVATED_CARDS_SQL = with_silver(
    "SELECT tarjeta_id, cliente_id, tipo, estado_codigo, fecha_emision FROM clean_cards WHERE fecha_activacion IS NULL"
)
