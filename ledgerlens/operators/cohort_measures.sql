-- Cohort size, members still active and retention percent per signup month.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT strftime(signup_date, '%Y-%m') AS signup_month, count(*)::BIGINT AS cohort_size, count(*) FILTER (WHERE NOT churned)::BIGINT AS cohort_retained,
       100.0 * count(*) FILTER (WHERE NOT churned) / count(*) AS cohort_retention_pct
FROM m GROUP BY 1
