-- Retention of the 12 latest cohorts across offsets 0-12.
WITH c AS (
WITH s AS (SELECT DISTINCT * FROM saas_snapshots),
a AS (SELECT cohort_date_key, months_since_start, count(DISTINCT customer_key) AS n
      FROM s WHERE NOT is_churned AND months_since_start BETWEEN 0 AND 12 GROUP BY 1, 2)
SELECT strftime(strptime(a.cohort_date_key::VARCHAR, '%Y%m%d')::DATE, '%Y-%m') AS cohort_label, a.months_since_start,
       a.n::BIGINT AS active_customers, z.n::BIGINT AS cohort_total,
       round((100.0 * a.n / z.n)::DECIMAL(38,10), 1)::DECIMAL(18,1) AS retention_pct
FROM a JOIN a z ON z.cohort_date_key = a.cohort_date_key AND z.months_since_start = 0
)
SELECT cohort_label,
       max(retention_pct) FILTER (WHERE months_since_start = 0) AS m0,
       max(retention_pct) FILTER (WHERE months_since_start = 1) AS m1,
       max(retention_pct) FILTER (WHERE months_since_start = 2) AS m2,
       max(retention_pct) FILTER (WHERE months_since_start = 3) AS m3,
       max(retention_pct) FILTER (WHERE months_since_start = 4) AS m4,
       max(retention_pct) FILTER (WHERE months_since_start = 5) AS m5,
       max(retention_pct) FILTER (WHERE months_since_start = 6) AS m6,
       max(retention_pct) FILTER (WHERE months_since_start = 7) AS m7,
       max(retention_pct) FILTER (WHERE months_since_start = 8) AS m8,
       max(retention_pct) FILTER (WHERE months_since_start = 9) AS m9,
       max(retention_pct) FILTER (WHERE months_since_start = 10) AS m10,
       max(retention_pct) FILTER (WHERE months_since_start = 11) AS m11,
       max(retention_pct) FILTER (WHERE months_since_start = 12) AS m12
FROM c WHERE cohort_label IN (SELECT DISTINCT cohort_label FROM c ORDER BY cohort_label DESC LIMIT 12)
GROUP BY cohort_label
