-- Product-limit estimate of the share of members still there after each month, per plan.
WITH m AS (SELECT membership_plan, greatest(tenure_months, 0) AS t, lower(trim(is_churned)) = 'yes' AS churned
           FROM (SELECT DISTINCT * FROM member_sheet) WHERE length(trim(member_id)) > 0),
g AS (SELECT membership_plan, unnest(range(0, max(t) + 1)) AS month FROM m GROUP BY membership_plan),
c AS (SELECT g.membership_plan, g.month::INT AS month, count(*) FILTER (WHERE t >= month) AS at_risk, count(*) FILTER (WHERE t = month AND churned) AS left_count
      FROM g JOIN m USING (membership_plan) GROUP BY ALL)
SELECT *, product(1 - left_count / at_risk) OVER (PARTITION BY membership_plan ORDER BY month) AS still_member FROM c
