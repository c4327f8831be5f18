-- Monthly revenue streams and personnel and technology cost.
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
)
SELECT year, month, (sum(amount) FILTER (WHERE category = 'Revenue' AND subcategory = 'Net Interest Income'))::DECIMAL(24,2) AS net_interest_income, (sum(amount) FILTER (WHERE category = 'Revenue' AND subcategory = 'Fee Income'))::DECIMAL(24,2) AS fee_income,
       (sum(amount) FILTER (WHERE category = 'Revenue' AND subcategory = 'Trading'))::DECIMAL(24,2) AS trading_revenue, (sum(amount) FILTER (WHERE category = 'OpEx' AND subcategory = 'Personnel'))::DECIMAL(24,2) AS personnel_cost,
       (sum(amount) FILTER (WHERE category = 'OpEx' AND subcategory = 'Technology'))::DECIMAL(24,2) AS technology_cost
FROM cat GROUP BY year, month
