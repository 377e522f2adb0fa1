-- The listing snapshots with the delivered ones appended.
-- uses: stg_listings
SELECT * FROM listings_daily_snapshot
UNION ALL
SELECT * EXCLUDE (line_id) FROM stg_listings WHERE listing_id NOTNULL
