-- Per month with actuals: whole-unit (half to even) actual and budget totals of the five categories.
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
a AS (
    SELECT year, month,
       coalesce(round_even(sum(CASE WHEN category = 'Revenue' THEN amount END), 0)::BIGINT, 0) AS a_revenue,
       coalesce(round_even(sum(CASE WHEN category = 'Provision' THEN amount END), 0)::BIGINT, 0) AS a_provision,
       coalesce(round_even(sum(CASE WHEN category = 'OpEx' THEN amount END), 0)::BIGINT, 0) AS a_opex,
       coalesce(round_even(sum(CASE WHEN category = 'D&A' THEN amount END), 0)::BIGINT, 0) AS a_da,
       coalesce(round_even(sum(CASE WHEN category = 'Tax' THEN amount END), 0)::BIGINT, 0) AS a_tax
    FROM cat GROUP BY year, month
),
bb AS (
    SELECT b.year::INT AS year, b.month::INT AS month,
       coalesce(round_even(sum(CASE WHEN c.category = 'Revenue' THEN b.budget_amount END), 0)::BIGINT, 0) AS b_revenue,
       coalesce(round_even(sum(CASE WHEN c.category = 'Provision' THEN b.budget_amount END), 0)::BIGINT, 0) AS b_provision,
       coalesce(round_even(sum(CASE WHEN c.category = 'OpEx' THEN b.budget_amount END), 0)::BIGINT, 0) AS b_opex,
       coalesce(round_even(sum(CASE WHEN c.category = 'D&A' THEN b.budget_amount END), 0)::BIGINT, 0) AS b_da,
       coalesce(round_even(sum(CASE WHEN c.category = 'Tax' THEN b.budget_amount END), 0)::BIGINT, 0) AS b_tax
    FROM (SELECT DISTINCT * FROM pl_budget) b JOIN pl_accounts c ON b.account_id = c.account_id
    GROUP BY 1, 2
)
SELECT printf('%04d-%02d', a.year, a.month) AS period,
       a.a_revenue, a.a_provision, a.a_opex, a.a_da, a.a_tax,
       coalesce(bb.b_revenue, 0)::BIGINT AS b_revenue, coalesce(bb.b_provision, 0)::BIGINT AS b_provision,
       coalesce(bb.b_opex, 0)::BIGINT AS b_opex, coalesce(bb.b_da, 0)::BIGINT AS b_da,
       coalesce(bb.b_tax, 0)::BIGINT AS b_tax
FROM a LEFT JOIN bb ON a.year = bb.year AND a.month = bb.month
