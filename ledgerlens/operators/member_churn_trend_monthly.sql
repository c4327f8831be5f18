-- Per churn month: churned in the month over everyone signed up by the month's end.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
),
d AS (SELECT last_day(churn_date) AS day, count(*) AS n FROM m WHERE churned AND churn_date IS NOT NULL GROUP BY 1)
SELECT d.day AS churn_date, strftime(d.day, '%Y-%m') AS period, year(d.day)::INT AS year,
       month(d.day)::INT AS month_num, strftime(d.day, '%B') AS month_name, d.n::BIGINT AS churned_count,
       CASE WHEN (SELECT count(*) FROM m s WHERE s.signup_date <= d.day) = 0 THEN NULL
            ELSE round((100.0 * d.n / (SELECT count(*) FROM m s WHERE s.signup_date <= d.day))::DECIMAL(38,10), 2)::DOUBLE END AS churn_rate_pct
FROM d
