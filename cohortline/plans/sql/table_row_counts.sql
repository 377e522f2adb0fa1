-- The rows of the seven stored tables.
-- uses: dim_users, fct_listing_ltv, fct_ad_spend_daily, cohorts_at_every_grain, grains
SELECT 'dim_users' AS table_name, count(*) AS row_count FROM dim_users
UNION ALL SELECT 'fct_listing_ltv', count(*) FROM fct_listing_ltv
UNION ALL SELECT 'fct_ad_spend_daily', count(*) FROM fct_ad_spend_daily
UNION ALL
SELECT 'fct_ltv_cac_' || grain, count(cohort_period)
FROM grains LEFT JOIN cohorts_at_every_grain USING (grain)
GROUP BY grain
