-- Per signup month and milestone: retained = active or tenure at least the milestone.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
),
ms(milestone) AS (VALUES (0), (3), (6), (12), (18), (24))
SELECT strftime(m.signup_date, '%Y-%m') AS cohort, 'Month ' || ms.milestone AS milestone_band,
       count(*)::BIGINT AS members,
       count(*) FILTER (WHERE NOT m.churned OR m.tenure_months >= ms.milestone)::BIGINT AS retained,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE round((100.0 * (count(*) FILTER (WHERE NOT m.churned OR m.tenure_months >= ms.milestone)) / (count(*)))::DECIMAL(38,10), 1)::DOUBLE END AS retention_pct
FROM m CROSS JOIN ms
GROUP BY 1, 2
