-- Revenue of the previous calendar month and the month-over-month change.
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
), mo AS (SELECT year, month, sum(amount) FILTER (WHERE category = 'Revenue') AS revenue, sum(amount) AS net_income FROM cat GROUP BY year, month)
SELECT c.year, c.month, c.revenue::DECIMAL(24,2) AS revenue, p.revenue::DECIMAL(24,2) AS revenue_pm,
       CASE WHEN (abs(p.revenue)) IS NULL OR (abs(p.revenue)) = 0 THEN 0.0 ELSE ((coalesce(c.revenue, 0) - p.revenue) / (abs(p.revenue)))::DOUBLE END AS revenue_mom_pct
FROM mo c LEFT JOIN mo p ON p.year * 12 + p.month = c.year * 12 + c.month - 1
