"""Reference SQL (DuckDB dialect) for the silver tables, over the raw tables as views.

Tests run these statements against the same raw tables and compare them with
the Spark jobs. ``SILVER_VIEWS`` is a list of common table expressions that the
other reference statements build on.
"""

from __future__ import annotations

MISSING = "('', 'nan', 'null', 'none', 'n/a')"
ASCII_WS_RUN = r"'[ \t\n\x0B\f\r]+'"


def _pseudo(c: str) -> str:
    return f"CASE WHEN lower(trim({c}, ' ')) IN {MISSING} THEN NULL ELSE {c} END"


def _category(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, {ASCII_WS_RUN}, ' ', 'g'), ' '))"


def _timestamp(c: str) -> str:
    v = f"trim({c}, ' ')"
    n = f"TRY_CAST({v} AS BIGINT)"
    return f"""CASE
      WHEN regexp_matches({v}, '^-?[0-9]{{12,13}}$') THEN make_timestamp((({n} - {n} % 1000) // 1000) * 1000000)
      WHEN regexp_matches({v}, '^-?[0-9]{{10}}$') THEN make_timestamp({n} * 1000000)
      WHEN regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime({v}, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({v}, '%Y-%m-%d')
      WHEN regexp_matches({v}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN try_strptime({v}, '%d/%m/%Y %H:%M:%S')
      WHEN regexp_matches({v}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN try_strptime({v}, '%d/%m/%Y')
    END"""


def _boolean(c: str) -> str:
    v = f"lower(trim({c}, ' '))"
    return f"CASE WHEN {v} IN ('true', '1', 's', 'si', 'sí') THEN true WHEN {v} IN ('false', '0', 'n', 'no') THEN false END"


def _amount(c: str) -> str:
    v = f"regexp_replace({c}, '[$, \\t\\n\\x0B\\f\\r]', '', 'g')"
    return f"CASE WHEN regexp_matches({v}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') THEN TRY_CAST({v} AS DECIMAL(18,2)) END"


def _card_type(c: str) -> str:
    v = _category(c)
    return f"CASE WHEN {v} IN ('f', 'fisica', 'física') THEN 'fisica' WHEN {v} IN ('v', 'virtual') THEN 'virtual' ELSE {v} END"


SILVER_VIEWS = f"""
c0 AS (
  SELECT {_pseudo('cliente_id')} AS cliente_id, {_pseudo('cedula')} AS cedula, {_pseudo('nombre')} AS nombre,
         {_pseudo('fecha_nacimiento')} AS fecha_nacimiento, {_pseudo('ciudad')} AS ciudad,
         {_pseudo('canal_adquisicion')} AS canal_adquisicion, {_pseudo('estado_cuenta')} AS estado_cuenta,
         {_pseudo('fecha_registro')} AS fecha_registro
  FROM bank_customers),
clean_customers AS (
  SELECT DISTINCT cliente_id, cedula, nombre, CAST({_timestamp('fecha_nacimiento')} AS DATE) AS fecha_nacimiento,
         {_category('ciudad')} AS ciudad, {_category('canal_adquisicion')} AS canal_adquisicion,
         {_category('estado_cuenta')} AS estado_cuenta, {_timestamp('fecha_registro')} AS fecha_registro
  FROM c0),
master_ids AS (SELECT DISTINCT cliente_id FROM clean_customers WHERE cliente_id IS NOT NULL),
m0 AS (
  SELECT {_pseudo('comercio_codigo')} AS comercio_codigo, {_pseudo('nombre_comercio')} AS nombre_comercio,
         {_pseudo('categoria')} AS categoria
  FROM merchant_catalog),
clean_merchant_catalog AS (
  SELECT DISTINCT comercio_codigo, nombre_comercio, {_category('categoria')} AS categoria FROM m0),
k0 AS (
  SELECT tarjeta_id, {_pseudo('cliente_id')} AS cliente_id, {_pseudo('tipo')} AS tipo, estado_codigo,
         {_pseudo('fecha_emision')} AS fecha_emision, {_pseudo('fecha_activacion')} AS fecha_activacion
  FROM cards),
k1 AS (
  SELECT DISTINCT tarjeta_id, cliente_id, {_card_type('tipo')} AS tipo, estado_codigo,
         {_timestamp('fecha_emision')} AS fecha_emision, {_timestamp('fecha_activacion')} AS fecha_activacion
  FROM k0),
clean_cards AS (
  SELECT k1.*, (k1.cliente_id IS NOT NULL AND m.cliente_id IS NULL) AS is_orphan_customer
  FROM k1 LEFT JOIN master_ids m ON k1.cliente_id = m.cliente_id),
t0 AS (
  SELECT transaccion_id, {_pseudo('cliente_id')} AS cliente_id, {_pseudo('fecha')} AS fecha, {_pseudo('monto')} AS monto,
         {_pseudo('tipo_transaccion')} AS tipo_transaccion, {_pseudo('es_devolucion')} AS es_devolucion,
         {_pseudo('comercio_codigo')} AS comercio_codigo
  FROM card_transactions),
t1 AS (
  SELECT DISTINCT transaccion_id, cliente_id, {_timestamp('fecha')} AS fecha, {_amount('monto')} AS monto,
         replace({_category('tipo_transaccion')}, ' ', '_') AS tipo_transaccion,
         {_boolean('es_devolucion')} AS es_devolucion, comercio_codigo
  FROM t0),
clean_transactions AS (
  SELECT t1.*, (t1.cliente_id IS NOT NULL AND m.cliente_id IS NULL) AS is_orphan_customer,
         (t1.comercio_codigo IS NOT NULL AND mc.comercio_codigo IS NULL) AS is_uncatalogued_merchant
  FROM t1 LEFT JOIN master_ids m ON t1.cliente_id = m.cliente_id
  LEFT JOIN (SELECT DISTINCT comercio_codigo FROM clean_merchant_catalog WHERE comercio_codigo IS NOT NULL) mc
    ON t1.comercio_codigo = mc.comercio_codigo),
i0 AS (
  SELECT interaccion_id, {_pseudo('cliente_id')} AS cliente_id, {_pseudo('campana')} AS campana, {_pseudo('canal')} AS canal,
         {_pseudo('respondio')} AS respondio, {_pseudo('fecha_contacto')} AS fecha_contacto
  FROM marketing_interactions),
i1 AS (
  SELECT DISTINCT interaccion_id, cliente_id, {_category('campana')} AS campana, {_category('canal')} AS canal,
         {_boolean('respondio')} AS respondio, {_timestamp('fecha_contacto')} AS fecha_contacto
  FROM i0),
clean_marketing_interactions AS (
  SELECT i1.*, (i1.cliente_id IS NOT NULL AND m.cliente_id IS NULL) AS is_orphan_customer
  FROM i1 LEFT JOIN master_ids m ON i1.cliente_id = m.cliente_id)
"""


def with_silver(body: str, ctes: str = "") -> str:
    """A statement whose body (and extra common table expressions) can use the clean_* tables."""
    extra = f", {ctes}" if ctes.strip() else ""
    return f"WITH {SILVER_VIEWS}{extra}\n{body}"


CLEAN_CUSTOMERS_SQL = with_silver("SELECT * FROM clean_customers")
CLEAN_CARDS_SQL = with_silver("SELECT * FROM clean_cards")
CLEAN_TRANSACTIONS_SQL = with_silver("SELECT * FROM clean_transactions")
CLEAN_MARKETING_INTERACTIONS_SQL = with_silver("SELECT * FROM clean_marketing_interactions")
CLEAN_MERCHANT_CATALOG_SQL = with_silver("SELECT * FROM clean_merchant_catalog")

SILVER_CLEANING_REPORT_SQL = with_silver("""
SELECT table_name, bronze_rows, silver_rows, bronze_rows - silver_rows AS rows_removed FROM (
  SELECT 'bank_customers' AS table_name, (SELECT count(*) FROM bank_customers) AS bronze_rows, (SELECT count(*) FROM clean_customers) AS silver_rows
  UNION ALL SELECT 'cards', (SELECT count(*) FROM cards), (SELECT count(*) FROM clean_cards)
  UNION ALL SELECT 'card_transactions', (SELECT count(*) FROM card_transactions), (SELECT count(*) FROM clean_transactions)
  UNION ALL SELECT 'marketing_interactions', (SELECT count(*) FROM marketing_interactions), (SELECT count(*) FROM clean_marketing_interactions)
  UNION ALL SELECT 'merchant_catalog', (SELECT count(*) FROM merchant_catalog), (SELECT count(*) FROM clean_merchant_catalog)
) r""")
