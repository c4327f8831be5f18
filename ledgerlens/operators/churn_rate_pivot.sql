-- Churn rate percent by month with one column per plan tier.
WITH c AS (
WITH s AS (SELECT DISTINCT * FROM saas_snapshots)
SELECT year(strptime(s.snapshot_date_key::VARCHAR, '%Y%m%d')::DATE)::INT AS year, month(strptime(s.snapshot_date_key::VARCHAR, '%Y%m%d')::DATE)::INT AS month_num,
       strftime(strptime(s.snapshot_date_key::VARCHAR, '%Y%m%d')::DATE, '%B') AS month_name, strftime(strptime(s.snapshot_date_key::VARCHAR, '%Y%m%d')::DATE, '%Y-%m') AS year_month,
       p.tier, count(DISTINCT s.customer_key)::BIGINT AS total_customers,
       count(*) FILTER (WHERE s.is_churned)::BIGINT AS churned_customers,
       round((100.0 * count(*) FILTER (WHERE s.is_churned) / count(DISTINCT s.customer_key))::DECIMAL(38,10), 2)::DECIMAL(18,2) AS churn_rate_pct,
       round(sum(s.mrr), 2)::DECIMAL(22,2) AS total_mrr
FROM s JOIN saas_plans p ON s.plan_key = p.plan_key
GROUP BY s.snapshot_date_key, p.tier
)
SELECT year_month,
       max(churn_rate_pct) FILTER (WHERE tier = 'Basic') AS basic,
       max(churn_rate_pct) FILTER (WHERE tier = 'Mid') AS mid,
       max(churn_rate_pct) FILTER (WHERE tier = 'Premium') AS premium
FROM c GROUP BY year_month
