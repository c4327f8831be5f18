-- Unweighted mean retention percent across cohorts per month offset.
WITH c AS (
WITH s AS (SELECT DISTINCT * FROM saas_snapshots),
a AS (SELECT cohort_date_key, months_since_start, count(DISTINCT customer_key) AS n
      FROM s WHERE NOT is_churned AND months_since_start BETWEEN 0 AND 12 GROUP BY 1, 2)
SELECT strftime(strptime(a.cohort_date_key::VARCHAR, '%Y%m%d')::DATE, '%Y-%m') AS cohort_label, a.months_since_start,
       a.n::BIGINT AS active_customers, z.n::BIGINT AS cohort_total,
       round((100.0 * a.n / z.n)::DECIMAL(38,10), 1)::DECIMAL(18,1) AS retention_pct
FROM a JOIN a z ON z.cohort_date_key = a.cohort_date_key AND z.months_since_start = 0
)
SELECT months_since_start, avg(retention_pct)::DOUBLE AS avg_retention_pct FROM c GROUP BY months_since_start
