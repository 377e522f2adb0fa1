-- Listings, hosts and value per city, per state and overall.
-- uses: fct_listing_ltv
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END
           AS area_level,
       state, city, count(DISTINCT listing_id) AS listing_count,
       count(DISTINCT host_user_id) AS host_count, coalesce(sum(host_ltv), 0) AS total_ltv
FROM fct_listing_ltv
GROUP BY ROLLUP (state, city)
