-- Active customers, MRR and ARR per snapshot month.
WITH s AS (SELECT DISTINCT * FROM saas_snapshots)
SELECT strftime(strptime(snapshot_date_key::VARCHAR, '%Y%m%d'), '%Y-%m') AS year_month,
       count(DISTINCT customer_key)::BIGINT AS active_customers,
       round(sum(mrr), 2)::DECIMAL(22,2) AS total_mrr, round(12 * sum(mrr), 2)::DECIMAL(22,2) AS total_arr
FROM s WHERE NOT is_churned GROUP BY snapshot_date_key
