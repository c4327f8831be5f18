-- Mean daily revenue over this and the two preceding months, days with revenue only.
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
),
d AS (SELECT txn_date, sum(amount) AS rev FROM cat WHERE category = 'Revenue' GROUP BY txn_date),
m AS (SELECT DISTINCT year(txn_date) AS year, month(txn_date) AS month FROM d)
SELECT m.year::INT AS year, m.month::INT AS month,
       (SELECT sum(rev)::DOUBLE / count(*) FROM d
         WHERE year(txn_date) * 12 + month(txn_date) BETWEEN m.year * 12 + m.month - 2 AND m.year * 12 + m.month) AS revenue_3m_daily_avg
FROM m
