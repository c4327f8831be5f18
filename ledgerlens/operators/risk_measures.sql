-- Per plan: active high- and medium-risk members, MRR at risk and at-risk percent.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
), s AS (SELECT *, (CASE WHEN last_visit_days_ago > 30 THEN 2 ELSE 0 END + CASE WHEN satisfaction_score <= 2 THEN 3 ELSE 0 END
     + CASE WHEN nps_score < 0 THEN 2 ELSE 0 END + CASE WHEN payment_failures > 1 THEN 2 ELSE 0 END
     + CASE WHEN avg_monthly_visits <= 2 THEN 1 ELSE 0 END)::INT AS score FROM m)
SELECT membership_plan,
       count(*) FILTER (WHERE NOT churned AND score >= 6)::BIGINT AS high_risk_members,
       count(*) FILTER (WHERE NOT churned AND score >= 3 AND score < 6)::BIGINT AS medium_risk_members,
       coalesce(sum(monthly_fee) FILTER (WHERE NOT churned AND score >= 6), 0)::DOUBLE AS mrr_at_risk,
       CASE WHEN count(*) FILTER (WHERE NOT churned) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE NOT churned AND score >= 6) / count(*) FILTER (WHERE NOT churned) END AS at_risk_pct
FROM s GROUP BY membership_plan
