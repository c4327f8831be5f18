-- Members, churn, MRR, tenure and satisfaction per plan and service type.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT membership_plan, service_type, count(*)::BIGINT AS total, count(*) FILTER (WHERE churned)::BIGINT AS churned, count(*) FILTER (WHERE NOT churned)::BIGINT AS active,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE round((100.0 * (count(*) FILTER (WHERE churned)) / (count(*)))::DECIMAL(38,10), 1)::DOUBLE END AS churn_rate_pct, coalesce(sum(monthly_fee) FILTER (WHERE NOT churned), 0)::DOUBLE AS mrr,
       round((avg(tenure_months))::DECIMAL(38,10), 1)::DOUBLE AS avg_tenure, round((avg(satisfaction_score))::DECIMAL(38,10), 2)::DOUBLE AS avg_satisfaction
FROM m GROUP BY membership_plan, service_type
