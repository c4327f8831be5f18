-- 2024 net income per region and branch type, in total and per posting branch.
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
SELECT b.region, b.branch_type, count(DISTINCT k.branch_id)::BIGINT AS branch_count,
       round(((sum(k.amount)) / 1000000)::DECIMAL(38,10), 2)::DOUBLE AS total_net_income_mm,
       round((sum(k.amount) / 1000000 / count(DISTINCT k.branch_id))::DECIMAL(38,10), 3)::DOUBLE AS ni_per_branch_mm
FROM cat k JOIN pl_branches b ON k.branch_id = b.branch_id
WHERE k.year = 2024
GROUP BY b.region, b.branch_type
