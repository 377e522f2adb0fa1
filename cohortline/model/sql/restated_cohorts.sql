-- Where two cohort tables differ. The statement that repeats this one names them earlier and later.
SELECT cohort_period,
       coalesce(later.user_count, 0) - coalesce(earlier.user_count, 0) AS user_change,
       coalesce(later.host_count, 0) - coalesce(earlier.host_count, 0) AS host_change,
       coalesce(later.listing_count, 0) - coalesce(earlier.listing_count, 0) AS listing_change,
       coalesce(later.total_ltv, 0) - coalesce(earlier.total_ltv, 0) AS ltv_change,
       coalesce(later.total_cac, 0) - coalesce(earlier.total_cac, 0) AS cac_change,
       earlier.ltv_cac_ratio AS ratio_before, later.ltv_cac_ratio AS ratio_after
FROM earlier FULL JOIN later USING (cohort_period)
WHERE user_change <> 0 OR host_change <> 0 OR listing_change <> 0 OR ltv_change <> 0
   OR cac_change <> 0
