-- Rows, value and spend of the seven tables and the four exports.
-- uses: dim_users, fct_listing_ltv, fct_ad_spend_daily, cohorts_at_every_grain, grains
SELECT 'dim_users' AS output_name, count(*) AS row_count,
       NULL::DECIMAL(38, 2) AS ltv_sum, NULL::DECIMAL(38, 2) AS spend_sum
FROM dim_users
UNION ALL SELECT 'fct_listing_ltv', count(*), sum(host_ltv), NULL FROM fct_listing_ltv
UNION ALL SELECT 'fct_ad_spend_daily', count(*), NULL, sum(total_spend) FROM fct_ad_spend_daily
UNION ALL
SELECT unnest(['fct_ltv_cac_' || grain, 'ltv_cac_' || grain]),
       count(cohort_period), sum(total_ltv), sum(total_cac)
FROM grains LEFT JOIN cohorts_at_every_grain USING (grain)
GROUP BY grain
