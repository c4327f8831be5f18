-- 2024 actuals per region for the five categories in whole units; every region listed.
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
s AS (
    SELECT b.region,
           round_even(sum(CASE WHEN k.category = 'Revenue' THEN k.amount END), 0)::BIGINT AS a_revenue,
           round_even(sum(CASE WHEN k.category = 'Provision' THEN k.amount END), 0)::BIGINT AS a_provision,
           round_even(sum(CASE WHEN k.category = 'OpEx' THEN k.amount END), 0)::BIGINT AS a_opex,
           round_even(sum(CASE WHEN k.category = 'D&A' THEN k.amount END), 0)::BIGINT AS a_da,
           round_even(sum(CASE WHEN k.category = 'Tax' THEN k.amount END), 0)::BIGINT AS a_tax
    FROM cat k JOIN pl_branches b ON k.branch_id = b.branch_id
    WHERE k.year = 2024 GROUP BY b.region
)
SELECT r.region, coalesce(s.a_revenue, 0)::BIGINT AS a_revenue, coalesce(s.a_provision, 0)::BIGINT AS a_provision,
       coalesce(s.a_opex, 0)::BIGINT AS a_opex, coalesce(s.a_da, 0)::BIGINT AS a_da, coalesce(s.a_tax, 0)::BIGINT AS a_tax
FROM (SELECT DISTINCT region FROM pl_branches) r LEFT JOIN s ON r.region = s.region
