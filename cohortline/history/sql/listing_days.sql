-- The one listing snapshot that counts per listing and day.
SELECT * FROM listings_daily_snapshot
WHERE snapshot_date NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY listing_id, snapshot_date
    ORDER BY host_user_id, status, city, state, monthly_price, listed_date
) = 1
