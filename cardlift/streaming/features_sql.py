"""Reference SQL (DuckDB dialect) for the monthly feature history, over the raw tables as views."""

from __future__ import annotations

from cardlift.plans.silver_sql import SILVER_VIEWS

MONTHLY_FEATURE_HISTORY_SQL = f"""
WITH {SILVER_VIEWS},
events AS (SELECT cliente_id, fecha, abs(monto) AS amount FROM clean_transactions WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(fecha)), max(fecha) + INTERVAL 60 DAY, INTERVAL 1 MONTH)) AS snapshot_time
  FROM events)
SELECT cliente_id, snapshot_time, count(*) AS tx_count, coalesce(CAST(sum(amount) AS DOUBLE), 0) AS total_amount,
       count(DISTINCT fecha) AS active_days, coalesce(CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0), 0) AS avg_amount,
       CAST(floor((epoch(snapshot_time) - epoch(max(fecha))) / 86400) AS BIGINT) AS recency_days
FROM events JOIN months ON fecha >= snapshot_time - INTERVAL 60 DAY AND fecha < snapshot_time
GROUP BY cliente_id, snapshot_time
"""
