-- Unsigned Revenue-type sums per fiscal period and scenario.
SELECT g.fiscal_period, g.scenario, round(sum(g.amount_usd), 2)::DECIMAL(28,2) AS revenue
FROM gl_entries g JOIN gl_accounts a ON g.account_key = a.account_key
WHERE a.account_type = 'Revenue' GROUP BY g.fiscal_period, g.scenario
