"""Reference SQL (DuckDB) for the wave planning jobs, over the raw tables as views."""

from __future__ import annotations

from cardlift.plans.evaluation_sql import days
from cardlift.plans.targeting_sql import with_targeting

READINESS = """
monthly AS (SELECT date_trunc('month', fecha)::DATE AS month, count(*) AS n FROM clean_transactions WHERE fecha IS NOT NULL GROUP BY 1),
calendar AS (SELECT unnest(generate_series((SELECT min(month) FROM monthly)::TIMESTAMP, (SELECT max(month) FROM monthly)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month),
peaks AS (
  SELECT month, coalesce(n, 0) AS transactions,
         max(coalesce(n, 0)) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_peak
  FROM calendar LEFT JOIN monthly USING (month)),
complete AS (
  SELECT *, coalesce(transactions >= 0.5 * earlier_peak, true) AS is_complete, (month + INTERVAL 1 MONTH)::DATE AS snapshot_date FROM peaks),
readiness AS (
  SELECT c.*, (SELECT min(month) FROM complete) <= c.snapshot_date - 60
         AND NOT EXISTS (SELECT 1 FROM complete o WHERE NOT o.is_complete AND o.month < c.snapshot_date AND o.snapshot_date > c.snapshot_date - 60) AS is_ready
  FROM complete c)
"""

SCORING_SNAPSHOT_READINESS_SQL = with_targeting("""
SELECT month, transactions, earlier_peak, is_complete, snapshot_date, is_ready,
       coalesce(month = (SELECT max(month) FROM readiness WHERE is_ready), false) AS is_latest
FROM readiness
""", ctes=READINESS)

ACTIVATION_LABEL_MATURITY_SQL = with_targeting("""
SELECT cutoff, cutoff_time, count(t.target) AS rows,
       CASE WHEN cutoff_time IS NOT NULL THEN count(*) FILTER (WHERE reference_date + INTERVAL 31 DAY > cutoff_time) END AS open_rows,
       CASE WHEN cutoff_time IS NOT NULL THEN count(*) FILTER (WHERE reference_date + INTERVAL 31 DAY > cutoff_time AND target = 1) END AS open_positives,
       avg(target) AS positive_rate, avg(target) FILTER (WHERE reference_date + INTERVAL 31 DAY <= cutoff_time) AS closed_positive_rate
FROM (SELECT 'last_transaction' AS cutoff, max(fecha) AS cutoff_time FROM clean_transactions
      UNION ALL SELECT 'last_complete_month', max(snapshot_date)::TIMESTAMP FROM readiness WHERE is_complete) c
LEFT JOIN training t ON true GROUP BY cutoff, cutoff_time
""", ctes=READINESS)


def _with_calendar_days(population: str, key: str, card: str, target: str) -> str:
    return f"""
SELECT '{population}' AS population, f.cliente_id, {card} AS tarjeta_id, f.reference_date, {target} AS target, f.tx_count, f.total_amount,
       (SELECT count(DISTINCT t.fecha::DATE) FROM clean_transactions t WHERE t.cliente_id = f.cliente_id
        AND t.fecha >= f.reference_date - INTERVAL 60 DAY AND t.fecha < f.reference_date) AS active_days,
       f.active_days AS active_timestamps, f.avg_amount, f.recency_days, f.age, f.tenure_days, f.ciudad, f.canal_adquisicion
FROM {key} f"""


CALENDAR_ACTIVE_DAYS_FEATURES_SQL = with_targeting(
    _with_calendar_days("training", "training_features", "f.tarjeta_id", "f.target")
    + " UNION ALL " + _with_calendar_days("candidates", "candidate_features", "NULL", "NULL")
)

FEATURE_STABILITY_INDEX_SQL = with_targeting("""
SELECT feature, count(*) AS bins, sum((c - t) * ln(c / t)) AS psi
FROM (SELECT feature, CASE WHEN nt = 0 THEN 0.0001 ELSE nt / (SELECT count(*) FROM training_features)::DOUBLE END AS t,
             CASE WHEN nc = 0 THEN 0.0001 ELSE nc / (SELECT count(*) FROM candidate_features)::DOUBLE END AS c
      FROM (SELECT feature, bin, count(*) FILTER (WHERE population = 'training') AS nt, count(*) FILTER (WHERE population = 'candidates') AS nc
            FROM binned GROUP BY feature, bin) n) s
GROUP BY feature
""", ctes=f"""
ordered AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS r, count(*) OVER (PARTITION BY feature) AS n
            FROM long_features WHERE population = 'training' AND value IS NOT NULL),
cuts AS (SELECT feature, list(DISTINCT value) AS points FROM ordered JOIN range(1, 10) j(j) ON r = (j * n + 9) // 10 GROUP BY feature),
binned AS (
  SELECT population, feature, CASE WHEN value IS NOT NULL THEN len(list_filter(points, lambda p: p < value))::VARCHAR END AS bin
  FROM long_features JOIN cuts USING (feature)
  {' '.join(f"UNION ALL SELECT '{p}', '{f}', {f} FROM {t}" for p, t in (('training', 'training_features'), ('candidates', 'candidate_features')) for f in ('ciudad', 'canal_adquisicion'))})
""")

ACTIVATION_TIME_CURVE_SQL = with_targeting("""
SELECT day, at_risk, activated, 1 - product(1 - activated / at_risk::DOUBLE) OVER (ORDER BY day) AS activated_share
FROM (SELECT d.day, count(*) FILTER (WHERE o.day >= d.day) AS at_risk, count(*) FILTER (WHERE o.day = d.day AND o.happened) AS activated
      FROM (SELECT DISTINCT day FROM observed WHERE happened) d, observed o GROUP BY d.day) s
""", ctes=READINESS + f""",
ended AS (SELECT max(snapshot_date)::TIMESTAMP AS t FROM readiness WHERE is_complete),
observed AS (
  SELECT coalesce(fecha_activacion < t, false) AS happened,
         {days("CASE WHEN fecha_activacion < t THEN fecha_activacion ELSE t END", "fecha_emision")} AS day
  FROM clean_cards, ended
  WHERE tipo = 'fisica' AND fecha_emision < t AND NOT coalesce(fecha_activacion < fecha_emision, false))
""")
