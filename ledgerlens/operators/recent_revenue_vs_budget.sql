-- Ledger revenue actual and budget for the last 8 periods with actuals.
WITH t AS (
SELECT g.fiscal_period, g.scenario, round(sum(g.amount_usd), 2)::DECIMAL(28,2) AS revenue
FROM gl_entries g JOIN gl_accounts a ON g.account_key = a.account_key
WHERE a.account_type = 'Revenue' GROUP BY g.fiscal_period, g.scenario
)
SELECT fiscal_period,
       coalesce(max(revenue) FILTER (WHERE scenario = 'Actual'), 0)::DECIMAL(28,2) AS actual,
       coalesce(max(revenue) FILTER (WHERE scenario = 'Budget'), 0)::DECIMAL(28,2) AS budget
FROM t
WHERE fiscal_period IN (SELECT DISTINCT fiscal_period FROM t WHERE scenario = 'Actual' ORDER BY fiscal_period DESC LIMIT 8)
GROUP BY fiscal_period
