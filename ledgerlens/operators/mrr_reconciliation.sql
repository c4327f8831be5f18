-- Recurring revenue billed by subscriptions against that reported by snapshots, per month and cause of the difference.
WITH s AS (SELECT DISTINCT * FROM saas_snapshots),
months AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 MONTH))::DATE AS month
           FROM (SELECT date_trunc('month', strptime(snapshot_date_key::VARCHAR, '%Y%m%d'))::DATE AS d FROM s)),
b AS (SELECT customer_key, month, sum(mrr) AS billed FROM saas_subscriptions JOIN months
          ON date_trunc('month', strptime(start_date_key::VARCHAR, '%Y%m%d')) <= month
         AND (NOT is_churned OR date_trunc('month', strptime(churn_date_key::VARCHAR, '%Y%m%d')) > month)
      GROUP BY ALL),
r AS (SELECT customer_key, date_trunc('month', strptime(snapshot_date_key::VARCHAR, '%Y%m%d'))::DATE AS month,
             coalesce(sum(mrr) FILTER (WHERE NOT is_churned), 0) AS reported, TRUE AS seen FROM s GROUP BY ALL),
j AS (SELECT month, coalesce(billed, 0) AS billed, coalesce(reported, 0) AS reported, seen FROM b FULL JOIN r USING (customer_key, month))
SELECT strftime(month, '%Y-%m') AS year_month,
       CASE WHEN billed = reported THEN 'agrees' WHEN seen IS NULL THEN 'no snapshot' WHEN reported = 0 THEN 'reported as churned'
            WHEN billed = 0 THEN 'not billed' ELSE 'amount differs' END AS cause,
       count(*) AS customers, sum(billed) AS billed_mrr, sum(reported) AS reported_mrr, sum(reported) - sum(billed) AS difference
FROM j WHERE billed <> 0 OR reported <> 0 GROUP BY ALL
