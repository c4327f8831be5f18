-- Year-to-date revenue at each month end of 2022-2024.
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
), sp AS (SELECT y AS year, m AS month FROM range(2022, 2025) t(y), range(1, 13) u(m))
SELECT sp.year::INT AS year, sp.month::INT AS month,
       coalesce((SELECT sum(amount) FROM cat WHERE cat.category = 'Revenue' AND cat.year = sp.year AND cat.month <= sp.month), 0)::DECIMAL(24,2) AS revenue_ytd
FROM sp
