-- Clean postings further than ten spreads from the median amount of their branch and account.
WITH c AS (SELECT DISTINCT * FROM pl_actuals WHERE branch_id IS NOT NULL AND amount IS NOT NULL AND account_id IN (SELECT account_id FROM pl_accounts)),
ranked AS (SELECT *, (amount * 100)::BIGINT AS cents, row_number() OVER (PARTITION BY branch_id, account_id ORDER BY amount) AS k, count(*) OVER (PARTITION BY branch_id, account_id) AS n FROM c),
m AS (SELECT branch_id, account_id, (sum(cents) FILTER (WHERE k = (n + 1) // 2) + sum(cents) FILTER (WHERE k = n // 2 + 1))::BIGINT AS m2 FROM ranked GROUP BY ALL),
d AS (SELECT ranked.*, m2, abs(2 * cents - m2) AS d2 FROM ranked JOIN m USING (branch_id, account_id)),
again AS (SELECT *, row_number() OVER (PARTITION BY branch_id, account_id ORDER BY d2) AS j FROM d),
s AS (SELECT branch_id, account_id, (sum(d2) FILTER (WHERE j = (n + 1) // 2) + sum(d2) FILTER (WHERE j = n // 2 + 1))::BIGINT AS s4 FROM again GROUP BY ALL)
SELECT txn_date, branch_id, account_id, amount, source_file, loaded_at, m2 / 200 AS typical_amount, CASE WHEN s4 > 0 THEN 2 * d2 / s4 END AS distance
FROM d JOIN s USING (branch_id, account_id) WHERE 2 * d2 > 10 * s4
