-- The distinct budget rows.
SELECT DISTINCT period, year, month, branch_id, account_id, budget_amount FROM pl_budget
