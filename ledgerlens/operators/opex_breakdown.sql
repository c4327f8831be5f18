-- 2024 operating expense per subcategory against budget, with its share of all 2024 OpEx.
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
m AS (
    SELECT subcategory, sum(actual) AS actual, sum(budget) AS budget
    FROM al WHERE year = 2024 AND category = 'OpEx' GROUP BY subcategory
),
tot AS (
    SELECT sum(k.amount) AS total FROM clean k JOIN pl_accounts c ON k.account_id = c.account_id
    WHERE year(k.txn_date) = 2024 AND c.category = 'OpEx'
)
SELECT m.subcategory,
       round(((m.actual) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS actual_mm, round(((m.budget) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS budget_mm,
       round(((m.actual - m.budget) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS variance_mm,
       CASE WHEN (abs(m.budget)) = 0 THEN NULL ELSE round((100 * (m.actual - m.budget) / (abs(m.budget)))::DECIMAL(38,10), 1)::DOUBLE END AS variance_pct,
       CASE WHEN (tot.total) = 0 THEN NULL ELSE round((100 * (m.actual) / (tot.total))::DECIMAL(38,10), 1)::DOUBLE END AS pct_of_total_opex
FROM m, tot
