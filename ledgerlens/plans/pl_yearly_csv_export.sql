-- Rows and amount total per exported dataset.
SELECT 'actual_' || year(txn_date) AS dataset, count(*)::BIGINT AS row_count, sum(amount)::DECIMAL(24,2) AS total_amount
FROM (SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at
    FROM pl_actuals
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL
      AND account_id IN (SELECT account_id FROM pl_accounts)) c GROUP BY year(txn_date)
UNION ALL
SELECT 'budget', count(*)::BIGINT, sum(budget_amount)::DECIMAL(24,2) FROM (SELECT DISTINCT * FROM pl_budget) b
