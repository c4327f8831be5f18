-- Monthly churn rate c / (a + c) and the three-month mean of daily rates over days with a churn.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', (SELECT min(signup_date) FROM m)), DATE '2025-04-01', INTERVAL 1 MONTH))::DATE AS ms
),
c_day AS (SELECT churn_date AS day, count(*) AS c FROM m WHERE churn_date IS NOT NULL GROUP BY 1),
a_day AS (SELECT signup_date AS day, count(*) AS a FROM m WHERE NOT churned GROUP BY 1),
day_rate AS (
    SELECT c.day, 100.0 * c.c / (c.c + coalesce(a.a, 0)) AS rate
    FROM c_day c LEFT JOIN a_day a ON a.day = c.day
)
SELECT strftime(months.ms, '%Y-%m') AS year_month,
       (SELECT CASE WHEN coalesce(sum(x.c), 0) + coalesce(sum(x.a), 0) = 0 THEN 0.0
                    ELSE 100.0 * coalesce(sum(x.c), 0) / (coalesce(sum(x.c), 0) + coalesce(sum(x.a), 0)) END
          FROM (SELECT c, 0 AS a FROM c_day WHERE date_trunc('month', day) = months.ms
                UNION ALL SELECT 0, a FROM a_day WHERE date_trunc('month', day) = months.ms) x) AS monthly_churn_rate_pct,
       (SELECT avg(rate) FROM day_rate
          WHERE day >= months.ms - INTERVAL 2 MONTH AND day < months.ms + INTERVAL 1 MONTH) AS churn_rate_3m_avg_pct
FROM months
