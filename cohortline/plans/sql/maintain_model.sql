-- The totals of every output of a full rebuild over the inputs and all deliveries.
-- uses: merged_users, merged_listings, merged_predictions, ad_spend_upsert
WITH users_daily_snapshot AS (FROM merged_users),
     listings_daily_snapshot AS (FROM merged_listings),
     listing_predictions AS (FROM merged_predictions),
     ad_spend_daily AS (FROM ad_spend_upsert)
SELECT * FROM {{output_totals}}
