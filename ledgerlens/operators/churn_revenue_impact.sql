-- Per churn month: members churned, monthly and lifetime revenue lost, mean tenure.
WITH m AS (
    SELECT *, coalesce(lower(trim(is_churned)) = 'yes', false) AS churned
    FROM (SELECT DISTINCT * FROM member_sheet
          WHERE member_id IS NOT NULL AND length(trim(member_id)) > 0) d
)
SELECT year(churn_date)::INT AS year, month(churn_date)::INT AS month_num,
       strftime(make_date(year(churn_date), month(churn_date), 1), '%B') AS month_name,
       count(*)::BIGINT AS members_churned, sum(monthly_fee)::DOUBLE AS mrr_lost, sum(total_revenue)::DOUBLE AS ltv_lost,
       round((avg(tenure_months))::DECIMAL(38,10), 1)::DOUBLE AS avg_tenure
FROM m WHERE churned AND churn_date IS NOT NULL
GROUP BY year(churn_date), month(churn_date)
