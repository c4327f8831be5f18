-- Operating expense per department, fiscal period and scenario.
SELECT c.department, g.fiscal_period, g.scenario, round(sum(g.amount_usd), 2)::DECIMAL(28,2) AS amount
FROM gl_entries g JOIN gl_accounts a ON g.account_key = a.account_key
JOIN cost_centers c ON g.cost_center_key = c.cost_center_key
WHERE a.account_type = 'OpEx' GROUP BY c.department, g.fiscal_period, g.scenario
