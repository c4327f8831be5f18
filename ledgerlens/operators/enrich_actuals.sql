-- Every clean posting with period, account category and branch region.
WITH clean AS (
    SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at
    FROM pl_actuals
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL
      AND account_id IN (SELECT account_id FROM pl_accounts)
)
SELECT k.txn_date, k.branch_id, k.account_id, k.amount, year(k.txn_date)::INT AS year, month(k.txn_date)::INT AS month,
       strftime(k.txn_date, '%Y-%m') AS period, c.category, c.subcategory, b.region, b.branch_type
FROM clean k JOIN pl_accounts c ON k.account_id = c.account_id
LEFT JOIN pl_branches b ON k.branch_id = b.branch_id
