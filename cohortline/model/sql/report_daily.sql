-- The daily cohort table in order, its ratio rounded.
-- uses: fct_ltv_cac_daily
SELECT cohort_period,
       * EXCLUDE (cohort_period) REPLACE (round(ltv_cac_ratio * 10000) / 10000 AS ltv_cac_ratio)
FROM fct_ltv_cac_daily
ORDER BY 1
