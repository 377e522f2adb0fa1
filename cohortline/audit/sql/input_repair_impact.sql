-- The monthly table rebuilt over repaired inputs, compared with the published one.
-- uses: fct_ltv_cac_monthly, repaired_users, repaired_spend
WITH earlier AS (FROM fct_ltv_cac_monthly),
     users_daily_snapshot AS (FROM repaired_users),
     ad_spend_daily AS (FROM repaired_spend),
     later AS {{fct_ltv_cac_monthly}}
SELECT * FROM {{restated_cohorts}}
