-- Quarantined postings per reason and delivery file (distinct rows, first failed rule).
WITH d AS (SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at FROM pl_actuals),
r AS (
    SELECT d.*, CASE WHEN branch_id IS NULL THEN 'null branch'
                     WHEN amount IS NULL THEN 'null amount'
                     WHEN account_id NOT IN (SELECT account_id FROM pl_accounts) THEN 'unknown account' END AS reject_reason
    FROM d
)
SELECT reject_reason, source_file, count(*)::BIGINT AS rejected_rows, sum(amount)::DECIMAL(24,2) AS rejected_amount
FROM r WHERE reject_reason IS NOT NULL GROUP BY reject_reason, source_file
