-- OpEx actual against budget per department and fiscal period (variance = budget - actual).
WITH o AS (
    SELECT c.department, g.fiscal_period, g.scenario, round(sum(g.amount_usd), 2) AS amount
    FROM gl_entries g JOIN gl_accounts a ON g.account_key = a.account_key
    JOIN cost_centers c ON g.cost_center_key = c.cost_center_key
    WHERE a.account_type = 'OpEx' GROUP BY 1, 2, 3
),
w AS (
    SELECT department, fiscal_period,
           coalesce(sum(amount) FILTER (WHERE scenario = 'Actual'), 0) AS actual,
           coalesce(sum(amount) FILTER (WHERE scenario = 'Budget'), 0) AS budget
    FROM o GROUP BY 1, 2
)
SELECT department, fiscal_period, actual::DECIMAL(28,2) AS actual, budget::DECIMAL(28,2) AS budget,
       (budget - actual)::DECIMAL(28,2) AS variance,
       CASE WHEN budget = 0 THEN NULL ELSE round((100 * (budget - actual) / budget)::DECIMAL(38,10), 1)::DOUBLE END AS variance_pct
FROM w
