-- The yearly cohort table in order, its ratio rounded.
-- uses: fct_ltv_cac_yearly
SELECT year(cohort_period) AS join_year,
       * EXCLUDE (cohort_period) REPLACE (round(ltv_cac_ratio * 10000) / 10000 AS ltv_cac_ratio)
FROM fct_ltv_cac_yearly
ORDER BY 1
