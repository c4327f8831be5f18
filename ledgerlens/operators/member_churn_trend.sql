-- Per churn day: churned that day over everyone signed up by that day (correlated count).
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
),
d AS (SELECT churn_date, count(*) AS n FROM m WHERE churned AND churn_date IS NOT NULL GROUP BY churn_date)
SELECT d.churn_date, strftime(d.churn_date, '%Y-%m') AS period, year(d.churn_date)::INT AS year,
       month(d.churn_date)::INT AS month_num, strftime(d.churn_date, '%B') AS month_name,
       d.n::BIGINT AS churned_count,
       CASE WHEN ((SELECT count(*) FROM m s WHERE s.signup_date <= d.churn_date)) = 0 THEN NULL ELSE round((100.0 * (d.n) / ((SELECT count(*) FROM m s WHERE s.signup_date <= d.churn_date)))::DECIMAL(38,10), 2)::DOUBLE END AS churn_rate_pct
FROM d
