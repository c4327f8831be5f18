-- 2024 per region and branch type: region revenue, posting branches, revenue and net income per branch.
WITH clean AS (
    SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at
    FROM pl_actuals
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL
      AND account_id IN (SELECT account_id FROM pl_accounts)
),
cat AS (
    SELECT k.txn_date, year(k.txn_date)::INT AS year, month(k.txn_date)::INT AS month, k.branch_id, k.amount,
           c.category, c.subcategory
    FROM clean k JOIN pl_accounts c ON k.account_id = c.account_id
),
j AS (SELECT k.*, b.region, b.branch_type FROM cat k JOIN pl_branches b ON k.branch_id = b.branch_id WHERE k.year = 2024),
g AS (SELECT region, branch_type, count(DISTINCT branch_id) AS n,
             coalesce(sum(amount) FILTER (WHERE category = 'Revenue'), 0) AS rev, sum(amount) AS ni
      FROM j GROUP BY region, branch_type)
SELECT region, branch_type,
       (SELECT coalesce(sum(amount) FILTER (WHERE category = 'Revenue'), 0) FROM j WHERE j.region = g.region)::DECIMAL(24,2) AS region_revenue,
       n::BIGINT AS branch_count, CASE WHEN (n) IS NULL OR (n) = 0 THEN 0.0 ELSE ((rev) / (n))::DOUBLE END AS revenue_per_branch, CASE WHEN (n) IS NULL OR (n) = 0 THEN 0.0 ELSE ((ni) / (n))::DOUBLE END AS net_income_per_branch
FROM g
