-- Rows, nulls and the sum of the values as numbers, for every column of the staged inputs.
WITH numbers AS (
    SELECT 'stg_users' AS view_name,
           [length(user_id), join_date - DATE '1970-01-01', length(state), length(status),
            length(nullif(trim(acquisition_channel), '')), snapshot_date - DATE '1970-01-01'
           ]::DECIMAL(38, 2)[] AS numbers
    FROM users_daily_snapshot
    UNION ALL
    SELECT 'stg_listings',
           [length(listing_id), length(host_user_id), length(status), length(city), length(state),
            monthly_price, listed_date - DATE '1970-01-01', snapshot_date - DATE '1970-01-01']
    FROM listings_daily_snapshot
    UNION ALL
    SELECT 'stg_predictions',
           [length(prediction_id), length(listing_id), host_ltv, length(model_version),
            epoch_us(predicted_at) // 1000000]
    FROM listing_predictions
    UNION ALL
    SELECT 'stg_ad_spend',
           [date - DATE '1970-01-01', length(campaign_id), length(channel), spend_amount,
            impressions, attributed_signups]
    FROM ad_spend_daily
    UNION ALL
    SELECT 'stg_reservations',
           [length(reservation_id), length(user_id), length(listing_id),
            reservation_date - DATE '1970-01-01', duration_months, amount]
    FROM reservations
), views(view_name, names) AS (VALUES
    ('stg_users', 'user_id join_date state status acquisition_channel snapshot_date'),
    ('stg_listings',
     'listing_id host_user_id status city state monthly_price listed_date snapshot_date'),
    ('stg_predictions', 'prediction_id listing_id host_ltv model_version predicted_at'),
    ('stg_ad_spend', 'date campaign_id channel spend_amount impressions attributed_signups'),
    ('stg_reservations',
     'reservation_id user_id listing_id reservation_date duration_months amount')
), places AS (
    SELECT view_name, unnest(split(names, ' ')) AS column_name,
           generate_subscripts(split(names, ' '), 1) AS place
    FROM views
)
SELECT view_name, column_name, count(numbers.numbers) AS row_count,
       count(numbers.numbers) - count(numbers.numbers[place]) AS null_count,
       coalesce(sum(numbers.numbers[place]), 0) AS control_total
FROM places LEFT JOIN numbers USING (view_name)
GROUP BY view_name, column_name
