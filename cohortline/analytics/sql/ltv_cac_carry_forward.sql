-- The monthly ratio with each spend row charged to its channel's next signup day.
-- uses: dim_users, fct_ltv_cac_monthly
WITH charges AS (
    SELECT date, spend_amount,
           (SELECT min(join_date) FROM dim_users
            WHERE acquisition_channel = channel AND join_date >= date) AS charged_on
    FROM ad_spend_daily
)
SELECT cohort_period, total_ltv,
       coalesce(sum(spend_amount) FILTER (charged_on = date), 0) AS same_day_cac,
       coalesce(sum(spend_amount) FILTER (charged_on > date), 0) AS carried_cac,
       total_ltv::DOUBLE / nullif(same_day_cac + carried_cac, 0)::DOUBLE AS ltv_cac_ratio
FROM fct_ltv_cac_monthly LEFT JOIN charges ON date_trunc('month', charged_on) = cohort_period
GROUP BY cohort_period, total_ltv
