-- The daily cohorts summed over the trailing 28 days.
-- uses: calendar, fct_ltv_cac_daily
SELECT calendar_date AS window_end,
       coalesce(sum(user_count), 0)::BIGINT AS user_count,
       coalesce(sum(host_count), 0)::BIGINT AS host_count,
       coalesce(sum(listing_count), 0)::BIGINT AS listing_count,
       coalesce(sum(total_ltv), 0) AS total_ltv, coalesce(sum(total_cac), 0) AS total_cac,
       sum(total_ltv)::DOUBLE / nullif(sum(total_cac), 0)::DOUBLE AS ltv_cac_ratio
FROM calendar
LEFT JOIN fct_ltv_cac_daily ON cohort_period BETWEEN calendar_date - 27 AND calendar_date
GROUP BY calendar_date
