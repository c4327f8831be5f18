-- Per plan: mean tenure (all, active, churned), visits, days since last visit and engagement score.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT membership_plan, avg(tenure_months) AS avg_tenure,
       avg(tenure_months) FILTER (WHERE NOT churned) AS avg_tenure_active,
       avg(tenure_months) FILTER (WHERE churned) AS avg_tenure_churned,
       avg(avg_monthly_visits) AS avg_monthly_visits, avg(last_visit_days_ago) AS avg_days_since_visit,
       100 * avg(avg_monthly_visits) / 20 AS engagement_score
FROM m GROUP BY membership_plan
