-- One row per subscription key: the row whose columns are smallest in column order.
SELECT subscription_key, customer_key, plan_key, segment_key, start_date_key, end_date_key, status, churn_reason,
       mrr, contract_months, is_churned, is_trial, churn_date_key
FROM (SELECT *, row_number() OVER (PARTITION BY subscription_key ORDER BY customer_key, plan_key, segment_key,
             start_date_key, end_date_key NULLS FIRST, status, churn_reason NULLS FIRST, mrr, contract_months,
             is_churned, is_trial, churn_date_key NULLS FIRST) AS rn
      FROM saas_subscriptions) s
WHERE rn = 1
