-- Monthly cost-to-income, EBITDA margin and net income margin.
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
SELECT year, month,
       CASE WHEN (revenue) IS NULL OR (revenue) = 0 THEN 0.0 ELSE ((abs(coalesce(opex, 0))) / (revenue))::DOUBLE END AS cost_to_income,
       CASE WHEN (revenue) IS NULL OR (revenue) = 0 THEN 0.0 ELSE ((coalesce(revenue, 0) + coalesce(provision, 0) + coalesce(opex, 0)) / (revenue))::DOUBLE END AS ebitda_margin,
       CASE WHEN (revenue) IS NULL OR (revenue) = 0 THEN 0.0 ELSE ((coalesce(revenue, 0) + coalesce(provision, 0) + coalesce(opex, 0) + coalesce(da, 0) + coalesce(tax, 0)) / (revenue))::DOUBLE END AS net_income_margin
FROM stmt
