-- One-row headline at the latest month with non-churned rows.
WITH s AS (SELECT DISTINCT * FROM saas_snapshots),
lt AS (SELECT * FROM s WHERE NOT is_churned
       AND snapshot_date_key = (SELECT max(snapshot_date_key) FROM s WHERE NOT is_churned))
SELECT count(DISTINCT customer_key)::BIGINT AS active_customers, round(sum(mrr), 2)::DECIMAL(22,2) AS total_mrr,
       round(12 * sum(mrr), 2)::DECIMAL(22,2) AS total_arr,
       round(avg(feature_usage_score)::DECIMAL(38,10), 1)::DOUBLE AS avg_engagement,
       round(avg(months_since_start)::DECIMAL(38,10), 1)::DOUBLE AS avg_tenure_months
FROM lt
