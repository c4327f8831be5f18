-- Members, churn rate, fee and satisfaction per tenure bucket.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
),
b AS (SELECT *, CASE WHEN tenure_months <= 3 THEN '0-3 months' WHEN tenure_months <= 6 THEN '4-6 months'
                     WHEN tenure_months <= 12 THEN '7-12 months' WHEN tenure_months <= 24 THEN '13-24 months'
                     ELSE '24+ months' END AS tenure_bucket FROM m)
SELECT tenure_bucket, count(*)::BIGINT AS total, count(*) FILTER (WHERE churned)::BIGINT AS churned,
       round((100.0 * count(*) FILTER (WHERE churned) / count(*))::DECIMAL(38,10), 1)::DOUBLE AS churn_rate_pct,
       round(avg(monthly_fee)::DECIMAL(38,10), 2)::DOUBLE AS avg_fee,
       round(avg(satisfaction_score)::DECIMAL(38,10), 2)::DOUBLE AS avg_satisfaction
FROM b GROUP BY tenure_bucket
