-- Churn rate percent per plan and its one-decimal label.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
),
p AS (SELECT membership_plan, CASE WHEN count(*) = 0 THEN 0 ELSE 100.0 * count(*) FILTER (WHERE churned) / count(*) END AS churn_rate_pct
      FROM m GROUP BY membership_plan)
SELECT membership_plan, churn_rate_pct::DOUBLE AS churn_rate_pct,
       round(churn_rate_pct::DECIMAL(38,10), 1)::VARCHAR || '%' AS churn_rate_label
FROM p
