-- The 15 accounts with the largest absolute variance in 2024.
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
),
per AS (
    SELECT account_id, sum(actual) AS actual, sum(budget) AS budget, sum(actual) - sum(budget) AS variance
    FROM al WHERE year = 2024 GROUP BY account_id
    ORDER BY abs(sum(actual) - sum(budget)) DESC, account_id LIMIT 15
)
SELECT c.account_code, c.account_name, c.category, c.subcategory,
       round(((p.actual) / 1000000)::DECIMAL(38,10), 3)::DOUBLE AS actual_mm, round(((p.budget) / 1000000)::DECIMAL(38,10), 3)::DOUBLE AS budget_mm,
       round(((p.variance) / 1000000)::DECIMAL(38,10), 3)::DOUBLE AS variance_mm,
       CASE WHEN (abs(p.budget)) = 0 THEN NULL ELSE round((100 * (p.variance) / (abs(p.budget)))::DECIMAL(38,10), 1)::DOUBLE END AS variance_pct
FROM per p JOIN pl_accounts c ON p.account_id = c.account_id
