-- 2024 operating expense per subcategory in whole units (half to even).
WITH clean AS (
    SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at
    FROM pl_actuals
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL
      AND account_id IN (SELECT account_id FROM pl_accounts)
),
cat AS (
    SELECT year(k.txn_date) AS year, month(k.txn_date) AS month, k.branch_id, k.amount, c.category, c.subcategory
    FROM clean k JOIN pl_accounts c ON k.account_id = c.account_id
)
SELECT subcategory, round_even(sum(amount), 0)::BIGINT AS amount
FROM cat WHERE year = 2024 AND category = 'OpEx' GROUP BY subcategory
