-- The 20 active customers with the lowest usage at the latest month.
WITH s AS (SELECT DISTINCT * FROM saas_snapshots),
lt AS (SELECT * FROM s WHERE NOT is_churned
       AND snapshot_date_key = (SELECT max(snapshot_date_key) FROM s WHERE NOT is_churned))
SELECT lt.customer_key, p.plan_name, g.segment_name, round(lt.mrr, 2)::DECIMAL(12,2) AS mrr,
       round(lt.feature_usage_score, 1)::DECIMAL(6,1) AS usage_score, lt.logins_last_30d, lt.support_tickets,
       CASE WHEN lt.feature_usage_score < 20 AND lt.support_tickets > 3 THEN 'Critical'
            WHEN lt.feature_usage_score < 40 AND lt.logins_last_30d < 5 THEN 'High'
            WHEN lt.feature_usage_score < 60 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM lt LEFT JOIN saas_plans p ON lt.plan_key = p.plan_key LEFT JOIN saas_segments g ON lt.segment_key = g.segment_key
ORDER BY lt.feature_usage_score ASC NULLS LAST, lt.mrr DESC, lt.customer_key
LIMIT 20
