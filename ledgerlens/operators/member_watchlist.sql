-- The 200 highest-risk active members tripping a serious rule.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT trim(member_id) AS member_id, trim(full_name) AS full_name, home_location, membership_plan, monthly_fee,
       tenure_months, avg_monthly_visits, last_visit_days_ago, satisfaction_score, nps_score, payment_failures,
       (CASE WHEN last_visit_days_ago > 30 THEN 2 ELSE 0 END + CASE WHEN satisfaction_score <= 2 THEN 3 ELSE 0 END
     + CASE WHEN nps_score < 0 THEN 2 ELSE 0 END + CASE WHEN payment_failures > 1 THEN 2 ELSE 0 END
     + CASE WHEN avg_monthly_visits <= 2 THEN 1 ELSE 0 END)::INT AS risk_score
FROM m
WHERE NOT churned
  AND (last_visit_days_ago > 30 OR satisfaction_score <= 2 OR nps_score < 0 OR payment_failures > 1)
ORDER BY risk_score DESC, monthly_fee DESC NULLS LAST, trim(member_id)
LIMIT 200
