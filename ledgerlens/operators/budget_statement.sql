-- Monthly budget totals.
WITH bud AS (
    SELECT b.year::INT AS year, b.month::INT AS month, b.budget_amount, c.category
    FROM (SELECT DISTINCT * FROM pl_budget) b JOIN pl_accounts c ON b.account_id = c.account_id
)
SELECT year, month, sum(budget_amount)::DECIMAL(24,2) AS total_budget,
       (sum(budget_amount) FILTER (WHERE category = 'Revenue'))::DECIMAL(24,2) AS revenue_budget,
       (sum(budget_amount) FILTER (WHERE category = 'OpEx'))::DECIMAL(24,2) AS opex_budget,
       (sum(budget_amount) FILTER (WHERE category IN ('Revenue', 'Provision', 'OpEx')))::DECIMAL(24,2) AS ebitda_budget,
       sum(budget_amount)::DECIMAL(24,2) AS net_income_budget
FROM bud GROUP BY year, month
