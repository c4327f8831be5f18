-- Latest active MRR by segment name with one column per tier, 0 when absent.
WITH c AS (
WITH s AS (SELECT DISTINCT * FROM saas_snapshots),
lt AS (SELECT * FROM s WHERE NOT is_churned
       AND snapshot_date_key = (SELECT max(snapshot_date_key) FROM s WHERE NOT is_churned))
SELECT g.segment_name, p.tier, count(DISTINCT lt.customer_key)::BIGINT AS customers, round(sum(lt.mrr), 2)::DECIMAL(22,2) AS total_mrr
FROM lt JOIN saas_segments g ON lt.segment_key = g.segment_key JOIN saas_plans p ON lt.plan_key = p.plan_key
GROUP BY g.segment_name, p.tier
)
SELECT segment_name,
       coalesce(max(total_mrr) FILTER (WHERE tier = 'Basic'), 0)::DECIMAL(22,2) AS basic,
       coalesce(max(total_mrr) FILTER (WHERE tier = 'Mid'), 0)::DECIMAL(22,2) AS mid,
       coalesce(max(total_mrr) FILTER (WHERE tier = 'Premium'), 0)::DECIMAL(22,2) AS premium
FROM c GROUP BY segment_name
