-- Raw values that do not match their column's documented pattern.
WITH tested(table_name, column_name, bad_value, allowed) AS (
    SELECT 'users_daily_snapshot', 'status', status, 'active|paused|churned'
    FROM users_daily_snapshot
    UNION ALL
    SELECT 'users_daily_snapshot', 'state', state, '[A-Z][A-Z]' FROM users_daily_snapshot
    UNION ALL
    SELECT 'users_daily_snapshot', 'acquisition_channel', acquisition_channel,
           'google_search|google_display|facebook|instagram|tiktok|referral|organic'
    FROM users_daily_snapshot WHERE acquisition_channel <> ''
    UNION ALL
    SELECT 'listings_daily_snapshot', 'status', status, 'active|inactive'
    FROM listings_daily_snapshot
    UNION ALL
    SELECT 'listings_daily_snapshot', 'state', state, '[A-Z][A-Z]' FROM listings_daily_snapshot
    UNION ALL
    SELECT 'ad_spend_daily', 'channel', channel,
           'google_search|google_display|facebook|instagram|tiktok'
    FROM ad_spend_daily
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM tested
WHERE regexp_full_match(bad_value, allowed) IS NOT TRUE
GROUP BY ALL
