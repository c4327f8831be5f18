-- 2024 revenue, operating expense and cost-to-income ratio per region.
WITH clean AS (
    SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at
    FROM pl_actuals
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL
      AND account_id IN (SELECT account_id FROM pl_accounts)
),
cat AS (
    SELECT year(k.txn_date) AS year, month(k.txn_date) AS month, k.branch_id, k.amount, c.category, c.subcategory
    FROM clean k JOIN pl_accounts c ON k.account_id = c.account_id
),
r AS (
    SELECT b.region,
           sum(CASE WHEN k.category = 'Revenue' THEN k.amount END) AS revenue,
           abs(sum(CASE WHEN k.category = 'OpEx' THEN k.amount END)) AS opex
    FROM cat k JOIN pl_branches b ON k.branch_id = b.branch_id
    WHERE k.year = 2024 GROUP BY b.region
)
SELECT region, round(((revenue) / 1000000)::DECIMAL(38,10), 1)::DOUBLE AS revenue_mm, round(((opex) / 1000000)::DECIMAL(38,10), 1)::DOUBLE AS opex_mm,
       CASE WHEN (revenue) = 0 THEN NULL ELSE round((100 * (opex) / (revenue))::DECIMAL(38,10), 1)::DOUBLE END AS cost_to_income_ratio_pct
FROM r WHERE revenue IS NOT NULL AND opex IS NOT NULL
