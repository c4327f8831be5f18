-- Fixed risk points per member and the risk tier.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
), s AS (SELECT trim(member_id) AS member_id, (CASE WHEN last_visit_days_ago > 30 THEN 2 ELSE 0 END + CASE WHEN satisfaction_score <= 2 THEN 3 ELSE 0 END
     + CASE WHEN nps_score < 0 THEN 2 ELSE 0 END + CASE WHEN payment_failures > 1 THEN 2 ELSE 0 END
     + CASE WHEN avg_monthly_visits <= 2 THEN 1 ELSE 0 END)::INT AS risk_score FROM m)
SELECT member_id, risk_score,
       CASE WHEN risk_score >= 6 THEN 'High Risk' WHEN risk_score >= 3 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_tier
FROM s
