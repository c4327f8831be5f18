-- Clean postings per month, branch and account.
SELECT strftime(txn_date, '%Y-%m') AS period, branch_id, account_id, count(*) AS postings, sum(amount) AS actual_amount, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM pl_actuals) JOIN pl_accounts USING (account_id) WHERE branch_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
