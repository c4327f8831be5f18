-- Revenue, COGS, gross profit, EBITDA and margins of the latest fiscal period with actuals.
WITH e AS (SELECT g.*, a.account_type FROM gl_entries g JOIN gl_accounts a ON g.account_key = a.account_key
           WHERE g.scenario = 'Actual'
             AND g.fiscal_period = (SELECT max(fiscal_period) FROM gl_entries WHERE scenario = 'Actual')),
s AS (SELECT max(fiscal_period) AS fiscal_period,
             round(sum(amount_usd) FILTER (WHERE account_type = 'Revenue'), 2) AS revenue,
             round(sum(amount_usd) FILTER (WHERE account_type = 'COGS'), 2) AS cogs,
             round(sum(amount_usd) FILTER (WHERE account_type = 'OpEx'), 2) AS opex
      FROM e)
SELECT fiscal_period, revenue::DECIMAL(28,2) AS revenue, cogs::DECIMAL(28,2) AS cogs,
       (revenue - cogs)::DECIMAL(28,2) AS gross_profit,
       CASE WHEN revenue = 0 THEN NULL ELSE round((100 * (revenue - cogs) / revenue)::DECIMAL(38,10), 1)::DECIMAL(28,1) END AS gp_margin_pct,
       (revenue - cogs - opex)::DECIMAL(28,2) AS ebitda,
       CASE WHEN revenue = 0 THEN NULL ELSE round((100 * (revenue - cogs - opex) / revenue)::DECIMAL(38,10), 1)::DECIMAL(28,1) END AS ebitda_margin_pct
FROM s
