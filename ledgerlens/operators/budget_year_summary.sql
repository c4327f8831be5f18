-- The 2024 budget's category totals truncated toward zero, with net income and EBITDA.
WITH s AS (
    SELECT coalesce(trunc(sum(CASE WHEN c.category = 'Revenue' THEN b.budget_amount END))::BIGINT, 0) AS revenue,
           coalesce(trunc(sum(CASE WHEN c.category = 'Provision' THEN b.budget_amount END))::BIGINT, 0) AS provision,
           coalesce(trunc(sum(CASE WHEN c.category = 'OpEx' THEN b.budget_amount END))::BIGINT, 0) AS opex,
           coalesce(trunc(sum(CASE WHEN c.category = 'D&A' THEN b.budget_amount END))::BIGINT, 0) AS da,
           coalesce(trunc(sum(CASE WHEN c.category = 'Tax' THEN b.budget_amount END))::BIGINT, 0) AS tax
    FROM (SELECT DISTINCT * FROM pl_budget) b JOIN pl_accounts c ON b.account_id = c.account_id
    WHERE b.year = 2024
)
SELECT revenue, provision, opex, da, tax,
       (revenue + provision + opex + da + tax)::BIGINT AS ni,
       (revenue + provision + opex)::BIGINT AS ebitda
FROM s
