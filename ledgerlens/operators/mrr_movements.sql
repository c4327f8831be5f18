-- Opening, new, returning, churned and closing MRR per calendar month.
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY start_date_key, subscription_key) AS nth
    FROM saas_subscriptions WHERE NOT is_churned OR churn_date_key IS NOT NULL),
moves AS (
    SELECT start_date_key // 100 AS ym, if(nth = 1, mrr, 0) AS n, if(nth > 1, mrr, 0) AS r, 0 AS c FROM counted
    UNION ALL SELECT churn_date_key // 100, 0, 0, mrr FROM counted WHERE is_churned),
months AS (
    SELECT unnest(generate_series(min(strptime(ym::VARCHAR, '%Y%m')), max(strptime(ym::VARCHAR, '%Y%m')), INTERVAL 1 MONTH)) AS m FROM moves),
per_month AS (
    SELECT strftime(m, '%Y-%m') AS year_month, coalesce(sum(n), 0) AS new_mrr, coalesce(sum(r), 0) AS returning_mrr, coalesce(sum(c), 0) AS churned_mrr
    FROM months LEFT JOIN moves ON ym = strftime(m, '%Y%m')::INT GROUP BY m),
totals AS (SELECT *, sum(new_mrr + returning_mrr - churned_mrr) OVER (ORDER BY year_month) AS closing_mrr FROM per_month),
opened AS (SELECT *, closing_mrr - new_mrr - returning_mrr + churned_mrr AS opening_mrr FROM totals)
SELECT year_month, opening_mrr, new_mrr, returning_mrr, churned_mrr, closing_mrr,
       round(100 * churned_mrr / nullif(opening_mrr, 0), 2) AS churned_pct
FROM opened
