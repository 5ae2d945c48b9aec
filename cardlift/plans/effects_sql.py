"""Reference SQL (DuckDB) for the effect jobs, over the raw tables as views."""

from __future__ import annotations

from cardlift.plans.evaluation_sql import days, with_cohorts

CHANGES = """
changes AS (
  SELECT cliente_id, cohort_group, sum(tx_count) FILTER (WHERE period = 'pre') AS earlier_tx, metric,
         sum(CASE WHEN period = 'post' THEN value ELSE -value END) AS change
  FROM (SELECT *, unnest(['tx_count', 'total_amount', 'active_days']) AS metric,
               unnest([tx_count::DOUBLE, total_amount, active_days::DOUBLE]) AS value FROM panel) l
  GROUP BY cliente_id, cohort_group, metric)
"""

COHORT_DIFFERENCE_IN_DIFFERENCES_SQL = with_cohorts("""
SELECT metric, nt, nc, t, c, t - c AS did, CASE WHEN nt > 1 AND nc > 1 THEN sqrt(vt / nt + vc / nc) END AS std_error
FROM (SELECT metric, count(*) FILTER (WHERE cohort_group = 'treated') AS nt, count(*) FILTER (WHERE cohort_group = 'control') AS nc,
             avg(change) FILTER (WHERE cohort_group = 'treated') AS t, avg(change) FILTER (WHERE cohort_group = 'control') AS c,
             var_samp(change) FILTER (WHERE cohort_group = 'treated') AS vt, var_samp(change) FILTER (WHERE cohort_group = 'control') AS vc
      FROM changes GROUP BY metric) s
""", ctes=CHANGES)

ACTIVITY_MATCHED_EFFECT_SQL = with_cohorts("""
SELECT metric, CAST(coalesce(sum(nt) FILTER (WHERE nt > 0 AND nc > 0), 0) AS BIGINT) AS matched_treated,
       CAST(coalesce(sum(nt) FILTER (WHERE nc = 0), 0) AS BIGINT) AS unmatched_treated,
       CAST(coalesce(sum(nc) FILTER (WHERE nt > 0 AND nc > 0), 0) AS BIGINT) AS matched_control,
       sum(t * nt) FILTER (WHERE nt > 0 AND nc > 0) / sum(nt) FILTER (WHERE nt > 0 AND nc > 0) AS treated_change,
       sum(c * nt) FILTER (WHERE nt > 0 AND nc > 0) / sum(nt) FILTER (WHERE nt > 0 AND nc > 0) AS control_change,
       sum((t - c) * nt) FILTER (WHERE nt > 0 AND nc > 0) / sum(nt) FILTER (WHERE nt > 0 AND nc > 0) AS effect
FROM (SELECT metric, earlier_tx, count(*) FILTER (WHERE cohort_group = 'treated') AS nt, count(*) FILTER (WHERE cohort_group = 'control') AS nc,
             avg(change) FILTER (WHERE cohort_group = 'treated') AS t, avg(change) FILTER (WHERE cohort_group = 'control') AS c
      FROM changes GROUP BY metric, earlier_tx) s
GROUP BY metric
""", ctes=CHANGES)

COHORT_WEEKLY_EVENT_STUDY_SQL = with_cohorts(f"""
SELECT g.cohort_group, CAST(g.week AS INTEGER) AS week, g.members, count(e.d) / g.members::DOUBLE AS mean_tx_count,
       coalesce(CAST(sum(abs(e.monto)) AS DOUBLE), 0) / g.members AS mean_total_amount
FROM (SELECT cohort_group, count(*) AS members, unnest(range(-8, 8)) AS week FROM cohort GROUP BY cohort_group) g
LEFT JOIN (SELECT c.cohort_group, {days('t.fecha', 'c.index_date')} AS d, t.monto
           FROM cohort c JOIN clean_transactions t ON t.cliente_id = c.cliente_id
           WHERE t.fecha IS NOT NULL AND c.index_date IS NOT NULL) e
  ON e.cohort_group = g.cohort_group AND e.d >= 7 * g.week AND e.d < 7 * g.week + 7
GROUP BY g.cohort_group, g.week, g.members
""")

PILOT_CHANGE_BY_TRANSACTION_TYPE_SQL = with_cohorts(f"""
SELECT tipo_transaccion, t, c, t - c AS difference FROM (
  SELECT tipo_transaccion,
         sum(CASE WHEN cohort_group <> 'treated' THEN 0 WHEN d < 0 THEN -1 ELSE 1 END) / (SELECT nullif(count(*), 0) FROM cohort WHERE cohort_group = 'treated')::DOUBLE AS t,
         sum(CASE WHEN cohort_group <> 'control' THEN 0 WHEN d < 0 THEN -1 ELSE 1 END) / (SELECT nullif(count(*), 0) FROM cohort WHERE cohort_group = 'control')::DOUBLE AS c
  FROM (SELECT k.cohort_group, t.tipo_transaccion, {days('t.fecha', 'k.index_date')} AS d
        FROM cohort k JOIN clean_transactions t ON t.cliente_id = k.cliente_id
        WHERE t.fecha IS NOT NULL AND k.index_date IS NOT NULL) e
  WHERE d BETWEEN -60 AND 59 GROUP BY tipo_transaccion) s
""")
