"""Reference SQL (DuckDB) for the targeting populations, features and fitted statistics."""

from __future__ import annotations

from cardlift.plans.evaluation_sql import COHORT_VIEWS, days
from cardlift.plans.silver_sql import with_silver

NUMERIC = ["tx_count", "total_amount", "active_days", "avg_amount", "recency_days", "age", "tenure_days"]


def _features(base: str, key: str) -> str:
    return f"""
SELECT b.*,
  CAST(coalesce(f.tx_count, 0) AS BIGINT) AS tx_count, coalesce(f.total_amount, 0.0) AS total_amount,
  CAST(coalesce(f.active_days, 0) AS BIGINT) AS active_days, coalesce(f.avg_amount, 0.0) AS avg_amount,
  CAST(coalesce({days('b.reference_date', 'f.last')}, 61) AS BIGINT) AS recency_days,
  CASE WHEN a.fecha_nacimiento >= DATE '1900-01-01' AND CAST(a.fecha_nacimiento AS TIMESTAMP) <= b.reference_date
       THEN {days('b.reference_date', 'CAST(a.fecha_nacimiento AS TIMESTAMP)')} / 365.25 END AS age,
  {days('b.reference_date', 'a.fecha_registro')} AS tenure_days,
  a.ciudad, coalesce(a.canal_adquisicion, 'desconocido') AS canal_adquisicion
FROM {base} b
LEFT JOIN (
  SELECT b.{key}, count(*) AS tx_count, CAST(sum(abs(t.monto)) AS DOUBLE) AS total_amount,
         CAST(sum(abs(t.monto)) AS DOUBLE) / count(t.monto) AS avg_amount,
         count(DISTINCT t.fecha) AS active_days, max(t.fecha) AS last
  FROM {base} b JOIN clean_transactions t ON t.cliente_id = b.cliente_id AND t.fecha IS NOT NULL
  WHERE {days('t.fecha', 'b.reference_date')} BETWEEN -60 AND -1
  GROUP BY b.{key}) f ON f.{key} = b.{key}
LEFT JOIN attrs a ON a.cliente_id = b.cliente_id"""


TARGETING_VIEWS = COHORT_VIEWS + f""",
reg AS (SELECT cliente_id, min(fecha_registro) AS registration FROM clean_customers WHERE cliente_id IS NOT NULL GROUP BY 1),
labelled AS (
  SELECT k.cliente_id, k.tarjeta_id, k.fecha_emision AS reference_date,
         CAST(coalesce({days('k.fecha_activacion', 'k.fecha_emision')} BETWEEN 0 AND 30, false) AS INTEGER) AS target,
         {days('k.fecha_activacion', 'k.fecha_emision')} AS delay,
         h.first_virtual_issue AS virtual_first, r.registration
  FROM physical k
  JOIN holder_groups h ON h.cliente_id = k.cliente_id AND h.card_group = 'physical_and_virtual'
  LEFT JOIN reg r ON r.cliente_id = k.cliente_id
  WHERE k.fecha_emision IS NOT NULL AND k.cliente_id IN (SELECT cliente_id FROM master_ids)),
training AS (
  SELECT cliente_id, tarjeta_id, reference_date, target FROM labelled
  WHERE virtual_first <= reference_date AND registration <= reference_date),
cand_all AS (
  SELECT h.cliente_id, TIMESTAMP '2026-05-01 00:00:00' AS reference_date, h.first_virtual_issue AS virtual_first, r.registration
  FROM holder_groups h LEFT JOIN reg r ON r.cliente_id = h.cliente_id
  WHERE h.card_group = 'virtual_only' AND h.cliente_id IN (SELECT cliente_id FROM master_ids)),
candidates AS (
  SELECT cliente_id, reference_date FROM cand_all WHERE virtual_first <= reference_date AND registration <= reference_date),
attrs AS (
  SELECT cliente_id, fecha_registro, fecha_nacimiento, ciudad, canal_adquisicion FROM (
    SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY fecha_registro IS NULL, fecha_registro,
           fecha_nacimiento NULLS FIRST, ciudad NULLS FIRST, canal_adquisicion NULLS FIRST) AS rn
    FROM clean_customers WHERE cliente_id IS NOT NULL) x WHERE rn = 1),
training_features AS ({_features('training', 'tarjeta_id')}),
candidate_features AS ({_features('candidates', 'cliente_id')}),
both_pops AS (
  SELECT 'training' AS population, {', '.join(NUMERIC)} FROM training_features
  UNION ALL SELECT 'candidates', {', '.join(NUMERIC)} FROM candidate_features),
long_features AS (
  {' UNION ALL '.join(f"SELECT population, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM both_pops" for f in NUMERIC)})
"""


def with_targeting(body: str, ctes: str = "") -> str:
    return with_silver(body, TARGETING_VIEWS + ("," + ctes if ctes.strip() else ""))


TRAINING_POPULATION_SQL = with_targeting("SELECT * FROM training")

CANDIDATE_POPULATION_SQL = with_targeting("SELECT * FROM candidates")

ELIGIBILITY_AUDIT_SQL = with_targeting("""
SELECT 'training' AS population, 'missing_virtual_issue' AS rule, CAST(count(*) FILTER (WHERE virtual_first IS NULL) AS BIGINT) AS rows FROM labelled
UNION ALL SELECT 'training', 'virtual_after_reference', CAST(count(*) FILTER (WHERE virtual_first > reference_date) AS BIGINT) FROM labelled
UNION ALL SELECT 'training', 'registered_after_reference', CAST(count(*) FILTER (WHERE registration > reference_date) AS BIGINT) FROM labelled
UNION ALL SELECT 'training', 'virtual_same_instant', CAST(count(*) FILTER (WHERE virtual_first = reference_date) AS BIGINT) FROM labelled
UNION ALL SELECT 'candidates', 'missing_virtual_issue', CAST(count(*) FILTER (WHERE virtual_first IS NULL) AS BIGINT) FROM cand_all
UNION ALL SELECT 'candidates', 'virtual_after_reference', CAST(count(*) FILTER (WHERE virtual_first > reference_date) AS BIGINT) FROM cand_all
UNION ALL SELECT 'candidates', 'registered_after_reference', CAST(count(*) FILTER (WHERE registration > reference_date) AS BIGINT) FROM cand_all
""")

LABEL_AUDIT_SQL = with_targeting("""
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE target = 0) AS BIGINT) AS negatives,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE target = 1) / count(*)::DOUBLE END AS positive_rate,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS activations_before_issue,
       CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS activations_after_window
FROM labelled
""")

TRAINING_FEATURE_TABLE_SQL = with_targeting("SELECT * FROM training_features")

CANDIDATE_FEATURES_SQL = with_targeting("SELECT * FROM candidate_features")

FEATURE_DISTRIBUTION_COMPARISON_SQL = with_targeting("""
SELECT population, feature, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long_features GROUP BY 1, 2
""")

FEATURE_RULE_VIOLATIONS_SQL = with_targeting("""
SELECT population, rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT population, 'missing_age' AS rule, count(*) FILTER (WHERE age IS NULL) AS rows FROM both_pops GROUP BY 1
  UNION ALL SELECT population, 'negative_tenure', count(*) FILTER (WHERE tenure_days < 0) FROM both_pops GROUP BY 1
  UNION ALL SELECT population, 'age_under_18', count(*) FILTER (WHERE age < 18) FROM both_pops GROUP BY 1
  UNION ALL SELECT population, 'age_over_100', count(*) FILTER (WHERE age > 100) FROM both_pops GROUP BY 1
) r
""")

NUMERIC_FEATURE_SCALING_SQL = with_targeting("""
SELECT feature, fill_value, avg(coalesce(value, fill_value)) AS mean, stddev_pop(coalesce(value, fill_value)) AS std,
       CASE WHEN stddev_pop(coalesce(value, fill_value)) = 0 THEN 1.0 ELSE stddev_pop(coalesce(value, fill_value)) END AS scale
FROM (SELECT l.feature, l.value, m.fill_value FROM long_features l
      JOIN (SELECT feature, quantile_cont(value, 0.5) AS fill_value FROM long_features WHERE population = 'training' GROUP BY 1) m
        ON m.feature = l.feature
      WHERE l.population = 'training') x
GROUP BY feature, fill_value
""")

CATEGORICAL_FEATURE_LEVELS_SQL = with_targeting("""
SELECT feature, level, fill_value, CAST(row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS INTEGER) AS position,
       feature || '_' || level AS column_name
FROM (
  SELECT DISTINCT c.feature, coalesce(c.value, m.fill_value) AS level, m.fill_value FROM cats c
  JOIN (SELECT feature, value AS fill_value FROM (
          SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) AS rn
          FROM cats WHERE value IS NOT NULL GROUP BY feature, value) WHERE rn = 1) m ON m.feature = c.feature
) l WHERE level IS NOT NULL
""", ctes="""
cats AS (SELECT 'ciudad' AS feature, ciudad AS value FROM training_features
         UNION ALL SELECT 'canal_adquisicion', canal_adquisicion FROM training_features)
""")

BASELINE_DECILE_LIFT_SQL = with_targeting("""
SELECT decile, CAST(count(*) AS BIGINT) AS rows, CAST(sum(target) AS BIGINT) AS positives,
       sum(target) / count(*)::DOUBLE AS positive_rate,
       CASE WHEN (SELECT avg(target) FROM training_features) > 0
            THEN (sum(target) / count(*)::DOUBLE) / (SELECT avg(target) FROM training_features) END AS lift
FROM (
  SELECT target, CASE WHEN n <= 1 THEN 1 ELSE CAST(greatest(1, ceil(10.0 * (r - 1) / (n - 1))) AS INTEGER) END AS decile
  FROM (SELECT target, row_number() OVER (ORDER BY tx_count, cliente_id, tarjeta_id) AS r, count(*) OVER () AS n
        FROM training_features) x
) d GROUP BY decile
""")
