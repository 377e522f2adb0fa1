-- The weekly cohort table in order, its ratio rounded.
-- uses: fct_ltv_cac_weekly
SELECT cohort_period AS week_start,
       * EXCLUDE (cohort_period) REPLACE (round(ltv_cac_ratio * 10000) / 10000 AS ltv_cac_ratio)
FROM fct_ltv_cac_weekly
ORDER BY 1
