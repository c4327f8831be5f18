-- Total, active, churned and new members per plan and signup month.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT membership_plan, strftime(signup_date, '%Y-%m') AS signup_month, count(*)::BIGINT AS total_members,
       count(*) FILTER (WHERE NOT churned)::BIGINT AS active_members, count(*) FILTER (WHERE churned)::BIGINT AS churned_members, count(*)::BIGINT AS new_members
FROM m GROUP BY 1, 2
