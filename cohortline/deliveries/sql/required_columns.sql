-- The columns and types that each delivered file must have: those of the table of its name.
SELECT table_name || '.csv' AS file_name, column_name, data_type
FROM information_schema.columns
WHERE table_name IN (
    'users_daily_snapshot', 'listings_daily_snapshot', 'listing_predictions', 'ad_spend_daily',
    'reservations'
)
