-- Monthly variance of revenue, OpEx, EBITDA and net income, each fact summed on its own.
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
), bud AS (
    SELECT b.year::INT AS year, b.month::INT AS month, b.budget_amount, c.category
    FROM (SELECT DISTINCT * FROM pl_budget) b JOIN pl_accounts c ON b.account_id = c.account_id
), a AS (
    SELECT year, month, coalesce(sum(amount) FILTER (WHERE category = 'Revenue'), 0) AS rev, coalesce(sum(amount) FILTER (WHERE category = 'OpEx'), 0) AS opex,
           coalesce(sum(amount) FILTER (WHERE category IN ('Revenue', 'Provision', 'OpEx')), 0) AS ebitda,
           sum(amount) AS ni
    FROM cat GROUP BY year, month
),
b AS (
    SELECT year, month, coalesce(sum(budget_amount) FILTER (WHERE category = 'Revenue'), 0) AS rev,
           coalesce(sum(budget_amount) FILTER (WHERE category = 'OpEx'), 0) AS opex,
           coalesce(sum(budget_amount) FILTER (WHERE category IN ('Revenue', 'Provision', 'OpEx')), 0) AS ebitda,
           sum(budget_amount) AS ni
    FROM bud GROUP BY year, month
),
v AS (
    SELECT coalesce(a.year, b.year) AS year, coalesce(a.month, b.month) AS month,
           coalesce(a.rev, 0) AS ra, coalesce(b.rev, 0) AS rb, coalesce(a.opex, 0) AS oa, coalesce(b.opex, 0) AS ob,
           coalesce(a.ebitda, 0) AS ea, coalesce(b.ebitda, 0) AS eb, coalesce(a.ni, 0) AS na, coalesce(b.ni, 0) AS nb
    FROM a FULL OUTER JOIN b ON a.year = b.year AND a.month = b.month
)
SELECT year, month, (ra - rb)::DECIMAL(24,2) AS revenue_variance, (oa - ob)::DECIMAL(24,2) AS opex_variance,
       (ea - eb)::DECIMAL(24,2) AS ebitda_variance, (na - nb)::DECIMAL(24,2) AS net_income_variance,
       CASE WHEN (abs(rb)) IS NULL OR (abs(rb)) = 0 THEN 0.0 ELSE ((ra - rb) / (abs(rb)))::DOUBLE END AS revenue_variance_pct,
       CASE WHEN (abs(ob)) IS NULL OR (abs(ob)) = 0 THEN 0.0 ELSE ((abs(oa) - abs(ob)) / (abs(ob)))::DOUBLE END AS opex_variance_pct,
       CASE WHEN (abs(eb)) IS NULL OR (abs(eb)) = 0 THEN 0.0 ELSE ((ea - eb) / (abs(eb)))::DOUBLE END AS ebitda_variance_pct,
       CASE WHEN (abs(nb)) IS NULL OR (abs(nb)) = 0 THEN 0.0 ELSE ((na - nb) / (abs(nb)))::DOUBLE END AS net_income_variance_pct
FROM v
