-- Row count of every table as stored.
SELECT 'pl_actuals' AS table_name, count(*)::BIGINT AS row_count FROM pl_actuals
UNION ALL
SELECT 'pl_budget', count(*)::BIGINT FROM pl_budget
UNION ALL
SELECT 'pl_accounts', count(*)::BIGINT FROM pl_accounts
UNION ALL
SELECT 'pl_branches', count(*)::BIGINT FROM pl_branches
UNION ALL
SELECT 'member_sheet', count(*)::BIGINT FROM member_sheet
UNION ALL
SELECT 'saas_plans', count(*)::BIGINT FROM saas_plans
UNION ALL
SELECT 'saas_segments', count(*)::BIGINT FROM saas_segments
UNION ALL
SELECT 'saas_subscriptions', count(*)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_snapshots', count(*)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'gl_accounts', count(*)::BIGINT FROM gl_accounts
UNION ALL
SELECT 'cost_centers', count(*)::BIGINT FROM cost_centers
UNION ALL
SELECT 'gl_entries', count(*)::BIGINT FROM gl_entries
