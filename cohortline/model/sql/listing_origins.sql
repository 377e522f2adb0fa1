-- Each listing's earliest snapshot.
SELECT listing_id, host_user_id, listed_date, city, state
FROM listings_daily_snapshot
QUALIFY row_number() OVER (
    PARTITION BY listing_id ORDER BY snapshot_date, host_user_id, listed_date, city, state
) = 1
