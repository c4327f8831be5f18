-- Year-over-year growth of actuals per category for 2023 and 2024.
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
y AS (SELECT year, category, sum(amount) AS total FROM cat GROUP BY year, category)
SELECT cur.year::INT AS year, cur.category,
       round(((cur.total) / 1000000)::DECIMAL(38,10), 1)::DOUBLE AS current_mm,
       round(((pr.total) / 1000000)::DECIMAL(38,10), 1)::DOUBLE AS prior_mm,
       CASE WHEN (abs(pr.total)) = 0 THEN NULL ELSE round((100 * (cur.total - pr.total) / (abs(pr.total)))::DECIMAL(38,10), 1)::DOUBLE END AS yoy_growth_pct
FROM y cur LEFT JOIN y pr ON pr.category = cur.category AND pr.year = cur.year - 1
WHERE cur.year IN (2023, 2024)
