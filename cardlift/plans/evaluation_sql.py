"""Reference SQL (DuckDB) for the programme evaluation jobs, over the raw tables as views."""

from __future__ import annotations

from cardlift.plans.silver_sql import with_silver

DAY_US = 86400000000


def days(later: str, earlier: str) -> str:
    """Floored whole days between two timestamps, in exact integer arithmetic."""
    d = f"(epoch_us({later}) - epoch_us({earlier}))"
    return f"(({d} - ((({d} % {DAY_US}) + {DAY_US}) % {DAY_US})) // {DAY_US})"


COHORT_VIEWS = f"""
holders AS (
  SELECT cliente_id,
         coalesce(bool_or(coalesce(tipo = 'fisica', false)), false) AS has_physical,
         coalesce(bool_or(coalesce(tipo = 'virtual', false)), false) AS has_virtual,
         min(CASE WHEN tipo = 'fisica' THEN fecha_emision END) AS first_physical_issue,
         min(CASE WHEN tipo = 'virtual' THEN fecha_emision END) AS first_virtual_issue
  FROM clean_cards WHERE cliente_id IS NOT NULL GROUP BY cliente_id),
holder_groups AS (
  SELECT *, CASE WHEN has_physical AND has_virtual THEN 'physical_and_virtual'
                 WHEN has_physical THEN 'physical_only'
                 WHEN has_virtual THEN 'virtual_only' ELSE 'other' END AS card_group
  FROM holders),
cohort AS (
  SELECT cliente_id,
         CASE WHEN card_group = 'physical_and_virtual' THEN first_physical_issue
              ELSE TIMESTAMP '2026-05-01 00:00:00' END AS index_date,
         CASE WHEN card_group = 'physical_and_virtual' THEN 'treated' ELSE 'control' END AS cohort_group
  FROM holder_groups
  WHERE card_group IN ('physical_and_virtual', 'virtual_only') AND cliente_id IN (SELECT cliente_id FROM master_ids)),
pilot AS (SELECT * FROM clean_marketing_interactions WHERE campana = 'piloto tarjeta fisica q2'),
physical AS (SELECT * FROM clean_cards WHERE tipo = 'fisica'),
tagged AS (
  SELECT c.cliente_id, c.cohort_group, c.index_date, t.transaccion_id, t.fecha, t.monto,
         CASE WHEN {days('t.fecha', 'c.index_date')} < 0 THEN 'pre' ELSE 'post' END AS period
  FROM cohort c JOIN clean_transactions t ON t.cliente_id = c.cliente_id
  WHERE t.fecha IS NOT NULL AND c.index_date IS NOT NULL
    AND {days('t.fecha', 'c.index_date')} BETWEEN -60 AND 59),
panel AS (
  SELECT g.cliente_id, g.cohort_group, g.period,
         CAST(count(t.transaccion_id) AS BIGINT) AS tx_count,
         coalesce(CAST(sum(abs(t.monto)) AS DOUBLE), 0.0) AS total_amount,
         CAST(count(DISTINCT t.fecha) AS BIGINT) AS active_days
  FROM (SELECT cliente_id, cohort_group, p.period FROM cohort, (VALUES ('pre'), ('post')) p(period)) g
  LEFT JOIN tagged t ON t.cliente_id = g.cliente_id AND t.period = g.period
  GROUP BY 1, 2, 3),
pre_metrics AS (
  SELECT c.cliente_id, c.cohort_group, c.index_date,
         CAST(count(t.transaccion_id) AS BIGINT) AS pre_tx_count,
         coalesce(CAST(sum(abs(t.monto)) AS DOUBLE), 0.0) AS pre_total_amount,
         CAST(count(DISTINCT t.fecha) AS BIGINT) AS pre_active_days
  FROM cohort c LEFT JOIN clean_transactions t
    ON t.cliente_id = c.cliente_id AND t.fecha IS NOT NULL AND c.index_date IS NOT NULL
   AND {days('t.fecha', 'c.index_date')} BETWEEN -60 AND -1
  GROUP BY 1, 2, 3)
"""


def with_cohorts(body: str, ctes: str = "") -> str:
    return with_silver(body, COHORT_VIEWS + ("," + ctes if ctes.strip() else ""))


CARD_OWNERSHIP_SQL = with_cohorts("SELECT cliente_id, has_physical, has_virtual, card_group FROM holder_groups")

HOLDER_COVERAGE_SQL = with_cohorts("""
SELECT CAST((SELECT count(*) FROM master_ids) AS BIGINT) AS customers,
       CAST((SELECT count(*) FROM holder_groups) AS BIGINT) AS card_holders,
       CAST((SELECT count(*) FROM master_ids) - (SELECT count(*) FROM holder_groups) AS BIGINT) AS without_card_by_difference,
       CAST((SELECT count(*) FROM master_ids WHERE cliente_id NOT IN (SELECT cliente_id FROM holder_groups)) AS BIGINT) AS without_card
""")

PILOT_CAMPAIGN_SUMMARY_SQL = with_cohorts("""
SELECT 'piloto tarjeta fisica q2' AS campaign, CAST(count(*) AS BIGINT) AS contacts,
       CAST(count(DISTINCT cliente_id) AS BIGINT) AS customers,
       min(fecha_contacto) AS first_contact, max(fecha_contacto) AS last_contact,
       CAST(count(*) FILTER (WHERE respondio) AS BIGINT) AS responded_true,
       CAST(count(*) FILTER (WHERE NOT respondio) AS BIGINT) AS responded_false,
       CAST(count(*) FILTER (WHERE respondio IS NULL) AS BIGINT) AS responded_null
FROM pilot
""")

CAMPAIGN_HOLDER_OVERLAP_SQL = with_cohorts("""
SELECT CAST((SELECT count(*) FROM a) AS BIGINT) AS campaign_customers,
       CAST((SELECT count(*) FROM b) AS BIGINT) AS physical_customers,
       CAST((SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)) AS BIGINT) AS in_both,
       CAST((SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) AS BIGINT) AS campaign_only,
       CAST((SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) AS BIGINT) AS physical_only
""", ctes="""
a AS (SELECT DISTINCT cliente_id FROM pilot WHERE cliente_id IS NOT NULL),
b AS (SELECT DISTINCT cliente_id FROM physical WHERE cliente_id IS NOT NULL)
""")

MONTHLY_EVENT_COUNTS_SQL = with_cohorts("""
SELECT series, CAST(date_trunc('month', ts) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'pilot_contacts' AS series, fecha_contacto AS ts FROM pilot
  UNION ALL SELECT 'physical_issues', fecha_emision FROM physical
  UNION ALL SELECT 'physical_activations', fecha_activacion FROM physical
) e WHERE ts IS NOT NULL GROUP BY 1, 2
""")

PRIOR_CONTACT_GAP_SQL = with_cohorts(f"""
SELECT a.cliente_id, a.first_physical_issue AS issue_date,
       min(CASE WHEN p.fecha_contacto <= a.first_physical_issue THEN {days('a.first_physical_issue', 'p.fecha_contacto')} END) AS days_before_issue
FROM holder_groups a LEFT JOIN pilot p ON p.cliente_id = a.cliente_id AND p.fecha_contacto IS NOT NULL
WHERE a.first_physical_issue IS NOT NULL
GROUP BY 1, 2
""")

CONTACT_ALIGNMENT_FUNNEL_SQL = with_cohorts(f"""
SELECT metric, CAST(customers AS BIGINT) AS customers, customers / (SELECT count(*) FROM per)::DOUBLE AS pct_physical FROM (
  SELECT 'physical_customers_with_issue_date' AS metric, count(*) AS customers FROM per
  UNION ALL SELECT 'campaign_overlap', count(*) FILTER (WHERE any_contact) FROM per
  UNION ALL SELECT 'prior_campaign_contact', count(*) FILTER (WHERE g IS NOT NULL) FROM per
  UNION ALL SELECT 'contact_within_30_days', count(*) FILTER (WHERE g BETWEEN 0 AND 30) FROM per
  UNION ALL SELECT 'contact_within_60_days', count(*) FILTER (WHERE g BETWEEN 0 AND 60) FROM per
  UNION ALL SELECT 'contact_within_90_days', count(*) FILTER (WHERE g BETWEEN 0 AND 90) FROM per
) m
""", ctes=f"""
per AS (
  SELECT a.cliente_id, count(p.fecha_contacto) > 0 AS any_contact,
         min(CASE WHEN p.fecha_contacto <= a.first_physical_issue THEN {days('a.first_physical_issue', 'p.fecha_contacto')} END) AS g
  FROM holder_groups a LEFT JOIN pilot p ON p.cliente_id = a.cliente_id AND p.fecha_contacto IS NOT NULL
  WHERE a.first_physical_issue IS NOT NULL GROUP BY 1)
""")

ACTIVATION_DELAY_DISTRIBUTION_SQL = with_cohorts("""
SELECT CAST(count(*) AS BIGINT) AS activated_cards, CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS negative_delays,
       CAST(count(delay) AS BIGINT) AS n, avg(delay) AS mean, stddev_samp(delay) AS std, CAST(min(delay) AS DOUBLE) AS min,
       quantile_cont(delay, 0.25) AS p25, quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.75) AS p75,
       quantile_cont(delay, 0.9) AS p90, quantile_cont(delay, 0.95) AS p95, CAST(max(delay) AS DOUBLE) AS max
FROM d
""", ctes=f"d AS (SELECT {days('fecha_activacion', 'fecha_emision')}::DOUBLE AS delay FROM physical WHERE fecha_activacion IS NOT NULL)")

FOLLOW_UP_COVERAGE_SQL = with_cohorts("""
SELECT CAST(count(*) AS BIGINT) AS cards, avg(post_days) AS mean, stddev_samp(post_days) AS std, CAST(min(post_days) AS DOUBLE) AS min,
       quantile_cont(post_days, 0.25) AS p25, quantile_cont(post_days, 0.5) AS p50, quantile_cont(post_days, 0.75) AS p75,
       CAST(max(post_days) AS DOUBLE) AS max, CAST(count(*) FILTER (WHERE post_days < 60) AS BIGINT) AS under_horizon
FROM d
""", ctes=f"""
last_tx AS (SELECT max(fecha) AS last FROM clean_transactions),
d AS (SELECT {days('(SELECT last FROM last_tx)', 'fecha_emision')}::DOUBLE AS post_days FROM physical WHERE fecha_emision IS NOT NULL)
""")

MEDIAN_TREATED_ISSUE_DATE_SQL = with_cohorts("""
SELECT CAST(count(*) AS BIGINT) AS cards,
       make_timestamp(CAST(floor(quantile_cont(epoch_us(fecha_emision), 0.5)) AS BIGINT)) AS median_issue
FROM physical
WHERE fecha_emision IS NOT NULL
  AND cliente_id IN (SELECT cliente_id FROM holder_groups WHERE card_group = 'physical_and_virtual')
""")

PILOT_COHORT_SQL = with_cohorts("SELECT cliente_id, index_date, cohort_group FROM cohort")

COHORT_PRE_METRICS_SQL = with_cohorts("SELECT * FROM pre_metrics")

COHORT_BASELINE_COMPARISON_SQL = with_cohorts("""
SELECT cohort_group, CAST(count(DISTINCT cliente_id) AS BIGINT) AS customers,
       round_even(avg(pre_tx_count), 2) AS mean_tx, round_even(median(pre_tx_count)::DOUBLE, 2) AS median_tx,
       round_even(avg(pre_total_amount), 2) AS mean_amount, round_even(median(pre_total_amount), 2) AS median_amount,
       round_even(avg(pre_active_days), 2) AS mean_active_days
FROM pre_metrics GROUP BY 1
""")

STANDARDIZED_MEAN_DIFFERENCES_SQL = with_cohorts("""
SELECT metric, CASE WHEN den = 0 THEN 0.0 ELSE (mt - mc) / den END AS smd FROM (
  SELECT metric, avg(v) FILTER (WHERE cohort_group = 'treated') AS mt, avg(v) FILTER (WHERE cohort_group = 'control') AS mc,
         sqrt((var_samp(v) FILTER (WHERE cohort_group = 'treated') + var_samp(v) FILTER (WHERE cohort_group = 'control')) / 2) AS den
  FROM (
    SELECT cohort_group, 'pre_tx_count' AS metric, pre_tx_count::DOUBLE AS v FROM pre_metrics
    UNION ALL SELECT cohort_group, 'pre_total_amount', pre_total_amount FROM pre_metrics
    UNION ALL SELECT cohort_group, 'pre_active_days', pre_active_days::DOUBLE FROM pre_metrics
  ) l GROUP BY metric
) s
""")

PHYSICAL_CONVERSION_SUMMARY_SQL = with_cohorts("""
SELECT CAST(count(*) AS BIGINT) AS issued, CAST(count(fecha_activacion) AS BIGINT) AS activated,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(fecha_activacion) / count(*)::DOUBLE END AS activation_rate
FROM physical
""")

CONVERSION_BY_ISSUE_MONTH_SQL = with_cohorts("""
SELECT CAST(date_trunc('month', fecha_emision) AS DATE) AS issue_month, CAST(count(*) AS BIGINT) AS issued,
       CAST(count(fecha_activacion) AS BIGINT) AS activated, count(fecha_activacion) / count(*)::DOUBLE AS activation_rate
FROM physical WHERE fecha_emision IS NOT NULL GROUP BY 1
""")

COHORT_PERIOD_EVENTS_SQL = with_cohorts("SELECT * FROM tagged")

COHORT_PERIOD_PANEL_SQL = with_cohorts("SELECT * FROM panel")

COHORT_PERIOD_SUMMARY_SQL = with_cohorts("""
SELECT cohort_group, period, CAST(count(DISTINCT cliente_id) AS BIGINT) AS customers,
       round_even(avg(tx_count), 2) AS mean_tx, round_even(median(tx_count)::DOUBLE, 2) AS median_tx,
       round_even(avg(total_amount), 2) AS mean_amount, round_even(median(total_amount), 2) AS median_amount,
       round_even(avg(active_days), 2) AS mean_active_days, round_even(median(active_days)::DOUBLE, 2) AS median_active_days
FROM panel GROUP BY 1, 2
""")

MONTHLY_TRANSACTION_COVERAGE_SQL = with_cohorts("""
SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT cliente_id) AS BIGINT) AS customers
FROM clean_transactions WHERE year(fecha) = 2026 GROUP BY 1
""")

PILOT_IMPACT_EVALUATION_SQL = with_cohorts("""
SELECT cohort_group, CAST(count(DISTINCT cliente_id) AS BIGINT) AS members,
  round_even(avg(tx_count) FILTER (WHERE period = 'pre'), 2) AS pre_tx_count,
  round_even(avg(tx_count) FILTER (WHERE period = 'post'), 2) AS post_tx_count,
  round_even(avg(tx_count) FILTER (WHERE period = 'post') - avg(tx_count) FILTER (WHERE period = 'pre'), 2) AS change_tx_count,
  round_even(avg(total_amount) FILTER (WHERE period = 'pre'), 2) AS pre_total_amount,
  round_even(avg(total_amount) FILTER (WHERE period = 'post'), 2) AS post_total_amount,
  round_even(avg(total_amount) FILTER (WHERE period = 'post') - avg(total_amount) FILTER (WHERE period = 'pre'), 2) AS change_total_amount,
  round_even(avg(active_days) FILTER (WHERE period = 'pre'), 2) AS pre_active_days,
  round_even(avg(active_days) FILTER (WHERE period = 'post'), 2) AS post_active_days,
  round_even(avg(active_days) FILTER (WHERE period = 'post') - avg(active_days) FILTER (WHERE period = 'pre'), 2) AS change_active_days
FROM panel GROUP BY 1
""")

CAMPAIGN_RESPONSE_BY_CHANNEL_SQL = with_cohorts("""
SELECT campana, canal, count(*) AS contacts, count(DISTINCT cliente_id) AS customers,
       count(*) FILTER (WHERE respondio) AS responded, count(*) FILTER (WHERE NOT respondio) AS not_responded,
       count(*) FILTER (WHERE respondio IS NULL) AS unknown,
       count(*) FILTER (WHERE respondio) / nullif(count(respondio), 0)::DOUBLE AS response_rate
FROM clean_marketing_interactions GROUP BY campana, canal
""")
