-- Days from each accepted row's own date to its delivery, per input and kind of line.
-- uses: judged_lines, stg_users, stg_listings, stg_predictions, stg_ad_spend, stg_reservations
WITH users AS (
    FROM users_daily_snapshot
    UNION ALL BY NAME
    SELECT stg_users.* REPLACE (nullif(field['acquisition_channel'], '') AS acquisition_channel)
    FROM stg_users JOIN judged_lines USING (line_id)
), spend AS (
    FROM ad_spend_daily
    UNION ALL BY NAME
    SELECT stg_ad_spend.*, nullif(field['campaign_name'], '') AS campaign_name
    FROM stg_ad_spend JOIN judged_lines USING (line_id)
), versions(table_name, line_id, day, key, content) AS (
    SELECT 'users_daily_snapshot', line_id, snapshot_date, [user_id, snapshot_date::TEXT],
           [join_date::TEXT, state, status, acquisition_channel]
    FROM users
    UNION ALL
    SELECT 'listings_daily_snapshot', line_id, snapshot_date, [listing_id, snapshot_date::TEXT],
           [host_user_id, status, city, state, monthly_price::TEXT, listed_date::TEXT]
    FROM (FROM listings_daily_snapshot UNION ALL BY NAME FROM stg_listings)
    UNION ALL
    SELECT 'listing_predictions', line_id, predicted_at::DATE, [prediction_id],
           [listing_id, host_ltv::TEXT, model_version, date_trunc('second', predicted_at)::TEXT]
    FROM (FROM listing_predictions UNION ALL BY NAME FROM stg_predictions)
    UNION ALL
    SELECT 'ad_spend_daily', line_id, date, [date::TEXT, campaign_id],
           [campaign_name, channel, spend_amount::TEXT, impressions::TEXT, attributed_signups::TEXT]
    FROM spend
    UNION ALL
    SELECT 'reservations', line_id, reservation_date, [reservation_id],
           [user_id, listing_id, reservation_date::TEXT, duration_months::TEXT, amount::TEXT]
    FROM (FROM reservations UNION ALL BY NAME FROM stg_reservations)
), judged AS (
    SELECT table_name, delivery_date - day AS days,
           CASE WHEN row_number() OVER (same_key ORDER BY delivery_date NULLS FIRST, line_id) = 1
                THEN 'new'
                WHEN row_number() OVER (same_row ORDER BY delivery_date NULLS FIRST, line_id) = 1
                THEN 'correction'
                ELSE 'repeat'
           END AS kind
    FROM versions LEFT JOIN csv_landing USING (line_id)
    WINDOW same_key AS (PARTITION BY table_name, key),
           same_row AS (PARTITION BY table_name, key, content)
)
SELECT table_name, kind, count(*) AS dated_lines, quantile_cont(days, 0.5) AS median_days_late,
       quantile_cont(days, 0.9) AS p90_days_late, max(days)::INTEGER AS max_days_late
FROM judged
WHERE days NOTNULL
GROUP BY table_name, kind
