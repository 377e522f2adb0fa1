-- The value side of the cohort tables.
-- uses: cohorts_at_every_grain
SELECT * EXCLUDE (total_cac, ltv_cac_ratio) FROM cohorts_at_every_grain
