-- Members, churn rate, visits and NPS per age group and gender.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT age_group, gender, count(*)::BIGINT AS total, count(*) FILTER (WHERE churned)::BIGINT AS churned, CASE WHEN (count(*)) = 0 THEN NULL ELSE round((100.0 * (count(*) FILTER (WHERE churned)) / (count(*)))::DECIMAL(38,10), 1)::DOUBLE END AS churn_rate_pct,
       round((avg(avg_monthly_visits))::DECIMAL(38,10), 1)::DOUBLE AS avg_visits, round((avg(nps_score))::DECIMAL(38,10), 1)::DOUBLE AS avg_nps
FROM m GROUP BY age_group, gender
