-- Churned members per stated reason; the share counts unstated reasons in its denominator.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT churn_reason, count(*)::BIGINT AS churned_count,
       CASE WHEN ((SELECT count(*) FROM m WHERE churned)) = 0 THEN NULL ELSE round((100.0 * (count(*)) / ((SELECT count(*) FROM m WHERE churned)))::DECIMAL(38,10), 1)::DOUBLE END AS pct_of_churned,
       round((avg(tenure_months))::DECIMAL(38,10), 1)::DOUBLE AS avg_tenure, round((avg(satisfaction_score))::DECIMAL(38,10), 2)::DOUBLE AS avg_satisfaction,
       round((avg(monthly_fee))::DECIMAL(38,10), 2)::DOUBLE AS avg_fee, sum(monthly_fee)::DOUBLE AS revenue_lost
FROM m WHERE churned AND churn_reason IS NOT NULL GROUP BY churn_reason
