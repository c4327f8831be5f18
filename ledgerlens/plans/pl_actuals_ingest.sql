-- Clean actuals: distinct postings with a branch, an amount and a known account, with their year.
SELECT txn_date, branch_id, account_id, amount, source_file, loaded_at, year(txn_date)::INT AS year
FROM (SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at
    FROM pl_actuals
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL
      AND account_id IN (SELECT account_id FROM pl_accounts)) c
