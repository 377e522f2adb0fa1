-- Each monthly cohort's bookings as renters and as hosts.
-- uses: fct_ltv_cac_monthly, dim_users, listing_origins
WITH renting AS (
    SELECT date_trunc('month', join_date)::DATE AS cohort_period,
           count(DISTINCT user_id) AS renters, sum(amount) AS paid
    FROM reservations JOIN dim_users USING (user_id) GROUP BY 1
), hosting AS (
    SELECT date_trunc('month', join_date)::DATE AS cohort_period, sum(amount) AS earned
    FROM reservations JOIN listing_origins USING (listing_id)
    JOIN dim_users ON dim_users.user_id = host_user_id
    GROUP BY 1
)
SELECT cohort_period, total_ltv, total_cac, coalesce(renters, 0) AS renter_count,
       coalesce(paid, 0) AS renter_amount, coalesce(earned, 0) AS host_amount,
       host_amount::DOUBLE / nullif(total_cac, 0)::DOUBLE AS booked_cac_ratio
FROM fct_ltv_cac_monthly
LEFT JOIN renting USING (cohort_period)
LEFT JOIN hosting USING (cohort_period)
