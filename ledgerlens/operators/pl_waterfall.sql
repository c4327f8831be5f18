-- Category totals of 2024 with Net Revenue, EBITDA and Pre-Tax Income subtotals, in millions.
WITH clean AS (
    SELECT DISTINCT txn_date, branch_id, account_id, amount, source_file, loaded_at
    FROM pl_actuals
    WHERE branch_id IS NOT NULL AND amount IS NOT NULL
      AND account_id IN (SELECT account_id FROM pl_accounts)
),
cat AS (
    SELECT year(k.txn_date) AS year, month(k.txn_date) AS month, k.branch_id, k.amount, c.category, c.subcategory
    FROM clean k JOIN pl_accounts c ON k.account_id = c.account_id
),
tot AS (SELECT category, sum(amount) AS total FROM cat WHERE year = 2024 GROUP BY category),
lines(line, sort_order, category) AS (VALUES
    ('Revenue', 1.0, 'Revenue'),
    ('Net Revenue', 1.5, 'Revenue'), ('Net Revenue', 1.5, 'Provision'),
    ('Provision', 2.0, 'Provision'),
    ('OpEx', 3.0, 'OpEx'),
    ('EBITDA', 3.5, 'Revenue'), ('EBITDA', 3.5, 'Provision'), ('EBITDA', 3.5, 'OpEx'),
    ('D&A', 4.0, 'D&A'),
    ('Pre-Tax Income', 4.5, 'Revenue'), ('Pre-Tax Income', 4.5, 'Provision'),
    ('Pre-Tax Income', 4.5, 'OpEx'), ('Pre-Tax Income', 4.5, 'D&A'),
    ('Tax', 5.0, 'Tax'))
SELECT l.line AS category, round(((sum(t.total)) / 1000000)::DECIMAL(38,10), 1)::DOUBLE AS actual_mm, l.sort_order::DOUBLE AS sort_order
FROM tot t JOIN lines l ON t.category = l.category
GROUP BY l.line, l.sort_order
