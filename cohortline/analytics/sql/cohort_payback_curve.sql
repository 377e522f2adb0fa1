-- Each monthly cohort's value listed at and up to every age.
-- uses: fct_ltv_cac_monthly, dim_users, fct_listing_ltv
WITH ages AS (
    SELECT cohort_period AS cohort_month, total_cac,
           unnest(range(date_diff('month', cohort_period, DATE '2026-06-01')))::INTEGER
               AS age_months
    FROM fct_ltv_cac_monthly
), listed AS (
    SELECT date_trunc('month', join_date) AS cohort, host_ltv,
           greatest(date_diff('month', join_date, listed_date), 0) AS age
    FROM dim_users JOIN fct_listing_ltv ON host_user_id = user_id
)
SELECT cohort_month, age_months,
       coalesce(sum(host_ltv) FILTER (age = age_months), 0) AS added_ltv,
       coalesce(sum(host_ltv), 0) AS cumulative_ltv,
       total_cac, cumulative_ltv >= total_cac AS paid_back
FROM ages LEFT JOIN listed ON cohort = cohort_month AND age <= age_months
GROUP BY cohort_month, age_months, total_cac
