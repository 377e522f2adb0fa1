-- Every user with their valued listings and the sum of those listings' predictions.
-- uses: dim_users, fct_listing_ltv
SELECT *,
       (SELECT count(DISTINCT listing_id) FROM fct_listing_ltv WHERE host_user_id = user_id)
           AS listings,
       (SELECT sum(host_ltv) FROM fct_listing_ltv WHERE host_user_id = user_id) AS ltv
FROM dim_users
