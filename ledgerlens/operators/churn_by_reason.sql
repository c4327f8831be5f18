-- Churned subscriptions and MRR lost per reason; NULL labelled Unknown after grouping.
SELECT coalesce(churn_reason, 'Unknown') AS churn_reason, count(*)::BIGINT AS churned_count,
       round(sum(mrr), 2)::DECIMAL(22,2) AS mrr_lost,
       round((100.0 * count(*) / (SELECT count(*) FROM saas_subscriptions WHERE is_churned))::DECIMAL(38,10), 2)::DECIMAL(18,2) AS pct_of_total
FROM saas_subscriptions WHERE is_churned GROUP BY churn_reason
