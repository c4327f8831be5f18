-- The conformed member table: trimmed ids, boolean flags, status, tenure bucket, revenue and signup periods.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT trim(member_id) AS member_id, trim(full_name) AS full_name, membership_plan, home_location, state,
       signup_date, churn_date, churned AS is_churned,
       CASE WHEN churned THEN 'Churned' ELSE 'Active' END AS status,
       coalesce(lower(trim(has_personal_trainer)) = 'yes', false) AS has_personal_trainer,
       monthly_fee, tenure_months,
       CASE WHEN tenure_months <= 3 THEN '0-3 months' WHEN tenure_months <= 6 THEN '4-6 months'
            WHEN tenure_months <= 12 THEN '7-12 months' WHEN tenure_months <= 24 THEN '13-24 months'
            ELSE '24+ months' END AS tenure_bucket,
       monthly_fee * tenure_months AS revenue,
       year(signup_date)::INT AS signup_year, month(signup_date)::INT AS signup_month,
       strftime(signup_date, '%Y-%m') AS signup_year_month
FROM m
