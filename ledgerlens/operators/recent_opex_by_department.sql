-- Actual and budget OpEx per department over the last four periods.
WITH o AS (
SELECT c.department, g.fiscal_period, g.scenario, round(sum(g.amount_usd), 2)::DECIMAL(28,2) AS amount
FROM gl_entries g JOIN gl_accounts a ON g.account_key = a.account_key
JOIN cost_centers c ON g.cost_center_key = c.cost_center_key
WHERE a.account_type = 'OpEx' GROUP BY c.department, g.fiscal_period, g.scenario
),
r AS (SELECT DISTINCT fiscal_period FROM o ORDER BY fiscal_period DESC LIMIT 4)
SELECT department,
       coalesce(sum(amount) FILTER (WHERE scenario = 'Actual' AND fiscal_period IN (SELECT fiscal_period FROM r)), 0)::DECIMAL(28,2) AS actual,
       coalesce(sum(amount) FILTER (WHERE scenario = 'Budget' AND fiscal_period IN (SELECT fiscal_period FROM r)), 0)::DECIMAL(28,2) AS budget
FROM o GROUP BY department
