-- Primary-key, not-null and foreign-key violations of the warehouse table contracts.
SELECT 'saas_subscriptions' AS table_name, 'pk' AS rule, (count(*) - count(DISTINCT subscription_key) + count(*) FILTER (WHERE subscription_key IS NULL))::BIGINT AS violations FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:subscription_key', count(*) FILTER (WHERE subscription_key IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:customer_key', count(*) FILTER (WHERE customer_key IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:plan_key', count(*) FILTER (WHERE plan_key IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:segment_key', count(*) FILTER (WHERE segment_key IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:start_date_key', count(*) FILTER (WHERE start_date_key IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:status', count(*) FILTER (WHERE status IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:mrr', count(*) FILTER (WHERE mrr IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:contract_months', count(*) FILTER (WHERE contract_months IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:is_churned', count(*) FILTER (WHERE is_churned IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'not_null:is_trial', count(*) FILTER (WHERE is_trial IS NULL)::BIGINT FROM saas_subscriptions
UNION ALL
SELECT 'saas_subscriptions', 'fk:plan_key', count(*)::BIGINT FROM saas_subscriptions x WHERE x.plan_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM saas_plans p WHERE p.plan_key = x.plan_key)
UNION ALL
SELECT 'saas_subscriptions', 'fk:segment_key', count(*)::BIGINT FROM saas_subscriptions x WHERE x.segment_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM saas_segments p WHERE p.segment_key = x.segment_key)
UNION ALL
SELECT 'saas_snapshots' AS table_name, 'pk' AS rule, (count(*) - count(DISTINCT snapshot_key) + count(*) FILTER (WHERE snapshot_key IS NULL))::BIGINT AS violations FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:snapshot_key', count(*) FILTER (WHERE snapshot_key IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:customer_key', count(*) FILTER (WHERE customer_key IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:plan_key', count(*) FILTER (WHERE plan_key IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:segment_key', count(*) FILTER (WHERE segment_key IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:snapshot_date_key', count(*) FILTER (WHERE snapshot_date_key IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:cohort_date_key', count(*) FILTER (WHERE cohort_date_key IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:status', count(*) FILTER (WHERE status IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:mrr', count(*) FILTER (WHERE mrr IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:cumulative_spend', count(*) FILTER (WHERE cumulative_spend IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:support_tickets', count(*) FILTER (WHERE support_tickets IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:logins_last_30d', count(*) FILTER (WHERE logins_last_30d IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:is_churned', count(*) FILTER (WHERE is_churned IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'not_null:months_since_start', count(*) FILTER (WHERE months_since_start IS NULL)::BIGINT FROM saas_snapshots
UNION ALL
SELECT 'saas_snapshots', 'fk:plan_key', count(*)::BIGINT FROM saas_snapshots x WHERE x.plan_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM saas_plans p WHERE p.plan_key = x.plan_key)
UNION ALL
SELECT 'saas_snapshots', 'fk:segment_key', count(*)::BIGINT FROM saas_snapshots x WHERE x.segment_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM saas_segments p WHERE p.segment_key = x.segment_key)
UNION ALL
SELECT 'saas_snapshots', 'fk:customer_key', count(*)::BIGINT FROM saas_snapshots x WHERE x.customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM saas_subscriptions p WHERE p.customer_key = x.customer_key)
UNION ALL
SELECT 'saas_plans' AS table_name, 'pk' AS rule, (count(*) - count(DISTINCT plan_key) + count(*) FILTER (WHERE plan_key IS NULL))::BIGINT AS violations FROM saas_plans
UNION ALL
SELECT 'saas_segments' AS table_name, 'pk' AS rule, (count(*) - count(DISTINCT segment_key) + count(*) FILTER (WHERE segment_key IS NULL))::BIGINT AS violations FROM saas_segments
UNION ALL
SELECT 'gl_entries' AS table_name, 'pk' AS rule, (count(*) - count(DISTINCT gl_key) + count(*) FILTER (WHERE gl_key IS NULL))::BIGINT AS violations FROM gl_entries
UNION ALL
SELECT 'gl_entries', 'not_null:gl_key', count(*) FILTER (WHERE gl_key IS NULL)::BIGINT FROM gl_entries
UNION ALL
SELECT 'gl_entries', 'not_null:account_key', count(*) FILTER (WHERE account_key IS NULL)::BIGINT FROM gl_entries
UNION ALL
SELECT 'gl_entries', 'not_null:cost_center_key', count(*) FILTER (WHERE cost_center_key IS NULL)::BIGINT FROM gl_entries
UNION ALL
SELECT 'gl_entries', 'not_null:posting_date_key', count(*) FILTER (WHERE posting_date_key IS NULL)::BIGINT FROM gl_entries
UNION ALL
SELECT 'gl_entries', 'not_null:fiscal_period', count(*) FILTER (WHERE fiscal_period IS NULL)::BIGINT FROM gl_entries
UNION ALL
SELECT 'gl_entries', 'not_null:journal_id', count(*) FILTER (WHERE journal_id IS NULL)::BIGINT FROM gl_entries
UNION ALL
SELECT 'gl_entries', 'not_null:amount_usd', count(*) FILTER (WHERE amount_usd IS NULL)::BIGINT FROM gl_entries
UNION ALL
SELECT 'gl_entries', 'not_null:scenario', count(*) FILTER (WHERE scenario IS NULL)::BIGINT FROM gl_entries
UNION ALL
SELECT 'gl_entries', 'fk:account_key', count(*)::BIGINT FROM gl_entries x WHERE x.account_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gl_accounts p WHERE p.account_key = x.account_key)
UNION ALL
SELECT 'gl_entries', 'fk:cost_center_key', count(*)::BIGINT FROM gl_entries x WHERE x.cost_center_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cost_centers p WHERE p.cost_center_key = x.cost_center_key)
UNION ALL
SELECT 'gl_accounts' AS table_name, 'pk' AS rule, (count(*) - count(DISTINCT account_key) + count(*) FILTER (WHERE account_key IS NULL))::BIGINT AS violations FROM gl_accounts
UNION ALL
SELECT 'cost_centers' AS table_name, 'pk' AS rule, (count(*) - count(DISTINCT cost_center_key) + count(*) FILTER (WHERE cost_center_key IS NULL))::BIGINT AS violations FROM cost_centers
