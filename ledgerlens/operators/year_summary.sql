-- Per year 2022-2024: category totals truncated toward zero, EBITDA and net income from those.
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
    SELECT year,
           coalesce(trunc(sum(CASE WHEN category = 'Revenue' THEN amount END))::BIGINT, 0) AS rev,
           coalesce(trunc(sum(CASE WHEN category = 'Provision' THEN amount END))::BIGINT, 0) AS prov,
           coalesce(trunc(sum(CASE WHEN category = 'OpEx' THEN amount END))::BIGINT, 0) AS opex,
           coalesce(trunc(sum(CASE WHEN category = 'D&A' THEN amount END))::BIGINT, 0) AS da,
           coalesce(trunc(sum(CASE WHEN category = 'Tax' THEN amount END))::BIGINT, 0) AS tax
    FROM cat GROUP BY year
)
SELECT y.year::INT AS year, coalesce(rev, 0)::BIGINT AS rev, coalesce(prov, 0)::BIGINT AS prov,
       coalesce(opex, 0)::BIGINT AS opex, coalesce(da, 0)::BIGINT AS da, coalesce(tax, 0)::BIGINT AS tax,
       (coalesce(rev, 0) + coalesce(prov, 0) + coalesce(opex, 0))::BIGINT AS ebitda,
       (coalesce(rev, 0) + coalesce(prov, 0) + coalesce(opex, 0) + coalesce(da, 0) + coalesce(tax, 0))::BIGINT AS ni
FROM (VALUES (2022), (2023), (2024)) y(year) LEFT JOIN s ON s.year = y.year
