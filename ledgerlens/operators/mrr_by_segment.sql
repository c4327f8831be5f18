-- Active customers and MRR by segment name and tier at the latest month.
WITH s AS (SELECT DISTINCT * FROM saas_snapshots),
lt AS (SELECT * FROM s WHERE NOT is_churned
       AND snapshot_date_key = (SELECT max(snapshot_date_key) FROM s WHERE NOT is_churned))
SELECT g.segment_name, p.tier, count(DISTINCT lt.customer_key)::BIGINT AS customers, round(sum(lt.mrr), 2)::DECIMAL(22,2) AS total_mrr
FROM lt JOIN saas_segments g ON lt.segment_key = g.segment_key JOIN saas_plans p ON lt.plan_key = p.plan_key
GROUP BY g.segment_name, p.tier
