-- The months whose figures the deliveries change.
-- uses: fct_ltv_cac_monthly, cohorts_after_deliveries
WITH earlier AS (FROM fct_ltv_cac_monthly),
     later AS (FROM cohorts_after_deliveries WHERE grain = 'monthly')
SELECT * FROM {{restated_cohorts}}
