-- Null and unknown ids per link between two inputs.
WITH links AS (
    SELECT 'listing_host' AS link, host_user_id AS id,
           id IN (SELECT user_id FROM users_daily_snapshot) AS found
    FROM listings_daily_snapshot
    UNION ALL
    SELECT 'reservation_user', user_id, user_id IN (SELECT user_id FROM users_daily_snapshot)
    FROM reservations
    UNION ALL
    SELECT 'prediction_listing', listing_id,
           listing_id IN (SELECT listing_id FROM listings_daily_snapshot)
    FROM listing_predictions
    UNION ALL
    SELECT 'reservation_listing', listing_id,
           listing_id IN (SELECT listing_id FROM listings_daily_snapshot)
    FROM reservations
), checks AS (
    SELECT unnest(['listing_host', 'reservation_user', 'prediction_listing', 'reservation_listing'])
        AS check_name
)
SELECT check_name, count(link) AS row_count, count(link) - count(id) AS null_rows,
       count(id) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT id) FILTER (NOT found) AS orphan_ids
FROM checks LEFT JOIN links ON link = check_name
GROUP BY check_name
