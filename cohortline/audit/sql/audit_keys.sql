-- Null, repeated and conflicting keys per input.
WITH per_key AS (
    SELECT 'users_daily_snapshot' AS table_name, user_id NOTNULL AND snapshot_date NOTNULL AS whole,
           count(*) AS copies, count(DISTINCT line) AS variants
    FROM users_daily_snapshot AS line GROUP BY user_id, snapshot_date
    UNION ALL
    SELECT 'listings_daily_snapshot', listing_id NOTNULL AND snapshot_date NOTNULL, count(*),
           count(DISTINCT line)
    FROM listings_daily_snapshot AS line GROUP BY listing_id, snapshot_date
    UNION ALL
    SELECT 'listing_predictions', prediction_id NOTNULL, count(*), count(DISTINCT line)
    FROM listing_predictions AS line GROUP BY prediction_id
    UNION ALL
    SELECT 'ad_spend_daily', date NOTNULL AND campaign_id NOTNULL, count(*), count(DISTINCT line)
    FROM ad_spend_daily AS line GROUP BY date, campaign_id
    UNION ALL
    SELECT 'reservations', reservation_id NOTNULL, count(*), count(DISTINCT line)
    FROM reservations AS line GROUP BY reservation_id
), tables AS (
    SELECT unnest([
        'users_daily_snapshot', 'listings_daily_snapshot', 'listing_predictions', 'ad_spend_daily',
        'reservations'
    ]) AS table_name
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (whole AND copies > 1) AS repeated_keys,
       coalesce(sum(copies - 1) FILTER (whole), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (whole AND variants > 1) AS conflicting_keys
FROM tables LEFT JOIN per_key USING (table_name)
GROUP BY table_name
