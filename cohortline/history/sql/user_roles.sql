-- Each user's side of the market.
-- uses: dim_users
SELECT user_id,
       CASE WHEN listing_count > 0 AND reservation_count > 0 THEN 'both'
            WHEN listing_count > 0 THEN 'host'
            WHEN reservation_count > 0 THEN 'renter'
            ELSE 'neither' END AS user_role,
       listing_count, reservation_count
FROM (
    SELECT user_id,
           (SELECT count(DISTINCT listing_id) FROM listings_daily_snapshot
            WHERE host_user_id = user_id) AS listing_count,
           (SELECT count(*) FROM reservations
            WHERE reservations.user_id = dim_users.user_id) AS reservation_count
    FROM dim_users
)
