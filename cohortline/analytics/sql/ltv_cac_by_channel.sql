-- The monthly cohort table per acquisition channel.
-- uses: cohort_ledger
SELECT date_trunc('month', join_date)::DATE AS cohort_month, acquisition_channel,
       count(user_id) AS user_count, count(*) FILTER (listings > 0) AS host_count,
       sum(listings)::BIGINT AS listing_count,
       coalesce(sum(ltv), 0) AS total_ltv, coalesce(sum(cost), 0) AS total_cac,
       total_ltv::DOUBLE / nullif(total_cac, 0)::DOUBLE AS ltv_cac_ratio,
       total_cac::DOUBLE / user_count AS cac_per_user
FROM cohort_ledger
GROUP BY 1, 2
