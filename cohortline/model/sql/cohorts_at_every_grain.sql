-- The cohort table at all four grains, each totalled directly from the ledger.
-- uses: cohort_ledger, grains
SELECT grain, date_trunc(unit, join_date)::DATE AS cohort_period,
       count(user_id) AS user_count,
       count(*) FILTER (listings > 0) AS host_count,
       sum(listings)::BIGINT AS listing_count,
       coalesce(sum(ltv), 0) AS total_ltv,
       coalesce(sum(cost), 0) AS total_cac,
       total_ltv::DOUBLE / nullif(total_cac, 0)::DOUBLE AS ltv_cac_ratio
FROM cohort_ledger, grains
GROUP BY 1, 2
