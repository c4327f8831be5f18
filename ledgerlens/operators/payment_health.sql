-- Per plan: mean payment failures, members with any failure and failure rate.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT membership_plan, avg(payment_failures) AS avg_payment_failures,
       count(*) FILTER (WHERE payment_failures > 0)::BIGINT AS members_with_issues,
       100.0 * count(*) FILTER (WHERE payment_failures > 0) / count(*) AS payment_failure_rate_pct
FROM m GROUP BY membership_plan
