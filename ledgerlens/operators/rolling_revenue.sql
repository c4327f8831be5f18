-- Monthly matched revenue and budget with a three-month rolling mean and variance percent.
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
    SELECT printf('%04d-%02d', year, month) AS year_month,
           coalesce(sum(CASE WHEN category = 'Revenue' THEN actual END), 0) AS actual,
           coalesce(sum(CASE WHEN category = 'Revenue' THEN budget END), 0) AS budget
    FROM al GROUP BY year, month
)
SELECT m.year_month,
       round(((m.actual) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS actual_rev_mm, round(((m.budget) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS budget_rev_mm,
       round((avg(m.actual) OVER (ORDER BY m.year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS rolling_3m_avg_mm,
       CASE WHEN (abs(m.budget)) = 0 THEN NULL ELSE round((100 * (m.actual - m.budget) / (abs(m.budget)))::DECIMAL(38,10), 1)::DOUBLE END AS monthly_var_pct
FROM m
