-- Per plan: mean satisfaction and NPS, promoter, passive and detractor counts and net promoter score.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT membership_plan, avg(satisfaction_score) AS avg_satisfaction, avg(nps_score) AS avg_nps,
       count(*) FILTER (WHERE nps_score >= 9)::BIGINT AS promoters,
       count(*) FILTER (WHERE nps_score BETWEEN 7 AND 8)::BIGINT AS passives,
       count(*) FILTER (WHERE nps_score IS NULL OR nps_score <= 6)::BIGINT AS detractors,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * (count(*) FILTER (WHERE nps_score >= 9)
            - count(*) FILTER (WHERE nps_score IS NULL OR nps_score <= 6)) / count(*) END AS net_promoter_score
FROM m GROUP BY membership_plan
