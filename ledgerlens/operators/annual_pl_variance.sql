-- Actual against budget per year and category, in millions.
WITH clean AS (
    SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at
    FROM pl_actuals
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL
      AND account_id IN (SELECT account_id FROM pl_accounts)
),
act AS (
    SELECT year(txn_date) AS year, month(txn_date) AS month, branch_id, account_id, sum(amount) AS actual
    FROM clean GROUP BY 1, 2, 3, 4
),
bud AS (
    SELECT year::INT AS year, month::INT AS month, branch_id, account_id, sum(budget_amount) AS budget
    FROM (SELECT DISTINCT * FROM pl_budget) b GROUP BY 1, 2, 3, 4
),
al AS (
    SELECT a.year, a.month, a.branch_id, a.account_id, a.actual, b.budget, c.category, c.subcategory
    FROM act a
    JOIN bud b ON a.year = b.year AND a.month = b.month AND a.branch_id = b.branch_id AND a.account_id = b.account_id
    JOIN pl_accounts c ON a.account_id = c.account_id
)
SELECT year::INT AS year, category,
       round(((sum(actual)) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS actual_mm,
       round(((sum(budget)) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS budget_mm,
       round(((sum(actual) - sum(budget)) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS variance_mm,
       CASE WHEN (abs(sum(budget))) = 0 THEN NULL ELSE round((100 * (sum(actual) - sum(budget)) / (abs(sum(budget))))::DECIMAL(38,10), 1)::DOUBLE END AS variance_pct
FROM al GROUP BY year, category
