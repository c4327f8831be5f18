-- The finance report's measures for each selection of year, region and branch type; NULL selects all values.
WITH a AS (SELECT year(txn_date)::INT AS year, branch_id, category, amount
           FROM (SELECT DISTINCT * FROM pl_actuals) JOIN pl_accounts USING (account_id) WHERE branch_id IS NOT NULL AND amount IS NOT NULL),
b AS (SELECT year::INT AS year, branch_id, category, budget_amount AS amount FROM (SELECT DISTINCT * FROM pl_budget) JOIN pl_accounts USING (account_id)),
f AS (SELECT 'a' AS fact, * FROM a UNION ALL SELECT 'b', * FROM b),
r AS (SELECT f.*, region, branch_type FROM f JOIN pl_branches USING (branch_id)),
s AS (SELECT DISTINCT y.year, g.region, t.branch_type
      FROM (SELECT DISTINCT year FROM r UNION ALL SELECT NULL) y, (SELECT DISTINCT region FROM r UNION ALL SELECT NULL) g,
           (SELECT DISTINCT branch_type FROM r UNION ALL SELECT NULL) t),
m AS (SELECT s.year, s.region, s.branch_type,
             coalesce(sum(amount) FILTER (WHERE fact = 'a' AND category = 'Revenue' AND same_type), 0) AS revenue,
             coalesce(sum(amount) FILTER (WHERE fact = 'a' AND same_type), 0) AS net_income,
             coalesce(sum(amount) FILTER (WHERE fact = 'a' AND category = 'Revenue'), 0) AS region_revenue,
             coalesce(sum(amount) FILTER (WHERE fact = 'b' AND category = 'Revenue' AND same_type), 0) AS rb,
             coalesce(sum(amount) FILTER (WHERE fact = 'a' AND category = 'OpEx' AND same_type), 0) AS oa,
             coalesce(sum(amount) FILTER (WHERE fact = 'b' AND category = 'OpEx' AND same_type), 0) AS ob,
             count(DISTINCT branch_id) FILTER (WHERE fact = 'a' AND same_type) AS branch_count
      FROM s JOIN (SELECT s.year AS sy, s.region AS sr, s.branch_type AS st, r.*, s.branch_type IS NULL OR s.branch_type = r.branch_type AS same_type
                   FROM s JOIN r ON (s.year IS NULL OR s.year = r.year) AND (s.region IS NULL OR s.region = r.region)) x
           ON s.year IS NOT DISTINCT FROM sy AND s.region IS NOT DISTINCT FROM sr AND s.branch_type IS NOT DISTINCT FROM st
      GROUP BY ALL HAVING count(*) FILTER (WHERE same_type) > 0),
v AS (SELECT *, CASE WHEN rb = 0 THEN 0 ELSE (revenue - rb)::DOUBLE / abs(rb) END AS rp, CASE WHEN ob = 0 THEN 0 ELSE (abs(oa) - abs(ob))::DOUBLE / abs(ob) END AS op FROM m)
SELECT year, region, branch_type, coalesce('FY' || year, 'All Years') AS year_label, revenue, net_income, region_revenue, branch_count,
       CASE WHEN branch_count = 0 THEN 0 ELSE revenue::DOUBLE / branch_count END AS revenue_per_branch,
       CASE WHEN branch_count = 0 THEN 0 ELSE net_income::DOUBLE / branch_count END AS net_income_per_branch,
       rp AS revenue_variance_pct, op AS opex_variance_pct,
       CASE WHEN rp > 0.02 THEN '▲ Favorable' WHEN rp < -0.02 THEN '▼ Unfavorable' ELSE '● On Target' END AS revenue_status,
       CASE WHEN op > 0.02 THEN '▼ Over Budget' WHEN op < -0.02 THEN '▲ Under Budget' ELSE '● On Target' END AS opex_status
FROM v
