-- Signed actual against signed budget per P&L line and fiscal period.
WITH e AS (SELECT g.*, a.pl_category, a.pl_line, a.account_type, a.is_debit_normal, a.display_order
           FROM gl_entries g JOIN gl_accounts a ON g.account_key = a.account_key),
act AS (SELECT pl_category, pl_line, account_type, is_debit_normal, display_order, fiscal_period, sum(amount_usd) AS actual
        FROM e WHERE scenario = 'Actual' GROUP BY ALL),
bud AS (SELECT pl_category, pl_line, account_type, fiscal_period, sum(amount_usd) AS budget
        FROM e WHERE scenario = 'Budget' GROUP BY ALL),
j AS (SELECT a.*, b.budget, CASE WHEN a.is_debit_normal THEN -1 ELSE 1 END AS sgn
      FROM act a LEFT JOIN bud b ON a.pl_line = b.pl_line AND a.fiscal_period = b.fiscal_period)
SELECT pl_category, pl_line, account_type, is_debit_normal, display_order, fiscal_period,
       (sgn * actual)::DECIMAL(28,2) AS actual_signed, (sgn * budget)::DECIMAL(28,2) AS budget_signed,
       round(sgn * actual - sgn * coalesce(budget, 0), 2)::DECIMAL(28,2) AS variance,
       CASE WHEN budget IS NULL OR budget = 0 THEN NULL
            ELSE round((100 * round(sgn * actual - sgn * coalesce(budget, 0), 2) / abs(sgn * budget))::DECIMAL(38,10), 2)::DECIMAL(28,2) END AS variance_pct
FROM j
