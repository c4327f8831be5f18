-- Per plan: MRR, MRR lost, ARR, ARPU, estimated LTV, revenue collected and annualised revenue lost.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
),
p AS (
    SELECT membership_plan, coalesce(sum(monthly_fee) FILTER (WHERE NOT churned), 0)::DOUBLE AS mrr,
           coalesce(sum(monthly_fee) FILTER (WHERE churned), 0)::DOUBLE AS mrr_lost,
           count(*) FILTER (WHERE NOT churned) AS active, count(*) FILTER (WHERE churned) AS churned_n, count(*) AS total,
           coalesce(sum(monthly_fee * tenure_months), 0)::DOUBLE AS total_revenue_collected
    FROM m GROUP BY membership_plan
),
q AS (SELECT *, CASE WHEN active = 0 THEN 0.0 ELSE mrr / active END AS arpu,
             CASE WHEN total = 0 THEN 0.0 ELSE churned_n / total END AS churn_frac FROM p)
SELECT membership_plan, mrr, mrr_lost, 12 * mrr AS arr, arpu,
       CASE WHEN churn_frac = 0 THEN 0.0 ELSE arpu / churn_frac END AS ltv_estimated,
       total_revenue_collected, 12 * mrr_lost AS revenue_lost_annualised
FROM q
