-- Month-over-month changes by signup month over a full month spine.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(signup_date)), date_trunc('month', max(signup_date)), INTERVAL 1 MONTH))::DATE AS ms FROM m
),
per AS (
    SELECT date_trunc('month', signup_date)::DATE AS ms, count(*) FILTER (WHERE churned) AS churned,
           coalesce(sum(monthly_fee) FILTER (WHERE NOT churned), 0) AS mrr, avg(satisfaction_score) AS sat
    FROM m GROUP BY 1
),
f AS (SELECT months.ms, coalesce(per.churned, 0) AS churned, coalesce(per.mrr, 0) AS mrr, per.sat
      FROM months LEFT JOIN per ON per.ms = months.ms)
SELECT strftime(cur.ms, '%Y-%m') AS year_month,
       (cur.churned - coalesce(prv.churned, 0))::BIGINT AS churn_mom_change,
       CASE WHEN coalesce(prv.churned, 0) = 0 THEN 0.0 ELSE 100.0 * (cur.churned - prv.churned) / prv.churned END AS churn_mom_change_pct,
       (cur.mrr - coalesce(prv.mrr, 0))::DOUBLE AS mrr_mom_change,
       cur.sat - prv.sat AS satisfaction_vs_prior
FROM f cur LEFT JOIN f prv ON prv.ms = cur.ms - INTERVAL 1 MONTH
