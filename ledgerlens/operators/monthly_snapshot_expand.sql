-- One row per subscription and month start, 24 months at most, up to 2025-06-30.
WITH b AS (
    SELECT *, date_trunc('month', strptime(start_date_key::VARCHAR, '%Y%m%d')::DATE)::DATE AS cohort_date,
           CASE WHEN churn_date_key IS NOT NULL THEN date_trunc('month', strptime(churn_date_key::VARCHAR, '%Y%m%d')::DATE)::DATE END AS churn_month
    FROM saas_subscriptions
),
e AS (SELECT b.*, k, (cohort_date + to_months(k))::DATE AS snapshot_date FROM b, range(0, 24) t(k))
SELECT subscription_key, customer_key, snapshot_date, cohort_date, k::INT AS months_since_start,
       coalesce(is_churned AND snapshot_date >= churn_month, false) AS is_churned,
       CASE WHEN coalesce(is_churned AND snapshot_date >= churn_month, false) THEN 'Churned' ELSE 'Active' END AS status,
       mrr, (mrr * (k + 1))::DECIMAL(14,2) AS cumulative_spend
FROM e WHERE snapshot_date <= DATE '2025-06-30'
