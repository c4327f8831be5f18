-- Status and contract end date per subscription.
SELECT subscription_key, start_date_key,
       CASE WHEN is_churned THEN 'Churned' ELSE 'Active' END AS status,
       CASE WHEN is_churned THEN strftime(strptime(start_date_key::VARCHAR, '%Y%m%d')::DATE + (30 * contract_months)::INT, '%Y%m%d')::INT END AS contract_end_date_key,
       churn_date_key
FROM saas_subscriptions
