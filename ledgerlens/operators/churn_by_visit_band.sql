-- Churn rate and satisfaction per band of average monthly visits.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
),
b AS (SELECT *, CASE WHEN avg_monthly_visits = 0 THEN '0 visits'
                     WHEN avg_monthly_visits BETWEEN 1 AND 4 THEN '1-4 visits'
                     WHEN avg_monthly_visits BETWEEN 5 AND 8 THEN '5-8 visits'
                     WHEN avg_monthly_visits BETWEEN 9 AND 12 THEN '9-12 visits'
                     ELSE '13+ visits' END AS visit_band FROM m)
SELECT visit_band, count(*)::BIGINT AS total, count(*) FILTER (WHERE churned)::BIGINT AS churned, CASE WHEN (count(*)) = 0 THEN NULL ELSE round((100.0 * (count(*) FILTER (WHERE churned)) / (count(*)))::DECIMAL(38,10), 1)::DOUBLE END AS churn_rate_pct,
       round((avg(satisfaction_score))::DECIMAL(38,10), 2)::DOUBLE AS avg_satisfaction
FROM b GROUP BY visit_band
