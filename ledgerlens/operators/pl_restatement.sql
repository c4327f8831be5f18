-- Clean postings per posting month, category and loading month, with the total known by then.
WITH clean AS (
    SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at FROM pl_actuals
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL),
added AS (
    SELECT strftime(txn_date, '%Y-%m') AS posting_month, category, strftime(loaded_at, '%Y-%m') AS loaded_month,
           count(*) AS postings, sum(amount) AS added_amount
    FROM clean JOIN pl_accounts USING (account_id) GROUP BY ALL),
known AS (
    SELECT *, sum(added_amount) OVER (PARTITION BY posting_month, category ORDER BY loaded_month) AS amount_to_date,
           sum(added_amount) OVER (PARTITION BY posting_month, category) AS total
    FROM added)
SELECT posting_month, category, loaded_month, postings, added_amount, amount_to_date,
       round(100 * amount_to_date / nullif(total, 0), 2) AS known_pct
FROM known
