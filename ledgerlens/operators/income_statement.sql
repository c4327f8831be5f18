-- Monthly income statement: category totals and blank-aware subtotals.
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
), stmt AS (
    SELECT year, month, sum(amount) AS total_actual, sum(amount) FILTER (WHERE category = 'Revenue') AS revenue, sum(amount) FILTER (WHERE category = 'Provision') AS provision,
           sum(amount) FILTER (WHERE category = 'OpEx') AS opex, sum(amount) FILTER (WHERE category = 'D&A') AS da, sum(amount) FILTER (WHERE category = 'Tax') AS tax
    FROM cat GROUP BY year, month
)
SELECT year, month, total_actual::DECIMAL(24,2) AS total_actual, revenue::DECIMAL(24,2) AS revenue,
       provision::DECIMAL(24,2) AS provision, opex::DECIMAL(24,2) AS opex, da::DECIMAL(24,2) AS da, tax::DECIMAL(24,2) AS tax,
       (CASE WHEN revenue IS NULL AND provision IS NULL THEN NULL ELSE coalesce(revenue, 0) + coalesce(provision, 0) END)::DECIMAL(24,2) AS net_revenue,
       (CASE WHEN revenue IS NULL AND provision IS NULL AND opex IS NULL THEN NULL ELSE coalesce(revenue, 0) + coalesce(provision, 0) + coalesce(opex, 0) END)::DECIMAL(24,2) AS ebitda,
       (CASE WHEN revenue IS NULL AND provision IS NULL AND opex IS NULL AND da IS NULL THEN NULL ELSE coalesce(revenue, 0) + coalesce(provision, 0) + coalesce(opex, 0) + coalesce(da, 0) END)::DECIMAL(24,2) AS pre_tax_income,
       (CASE WHEN revenue IS NULL AND provision IS NULL AND opex IS NULL AND da IS NULL AND tax IS NULL THEN NULL ELSE coalesce(revenue, 0) + coalesce(provision, 0) + coalesce(opex, 0) + coalesce(da, 0) + coalesce(tax, 0) END)::DECIMAL(24,2) AS net_income
FROM stmt
