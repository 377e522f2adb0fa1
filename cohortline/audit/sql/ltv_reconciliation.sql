-- Every prediction by whether, and why not, it reaches a report.
-- uses: listing_origins, dim_users
WITH traced AS (
    SELECT listing_predictions.*,
           CASE WHEN origin.listing_id IS NULL THEN 'no_listing'
                WHEN host_user_id IS NULL THEN 'no_host'
                WHEN host_user_id NOT IN (SELECT user_id FROM users_daily_snapshot)
                    THEN 'unknown_host'
                WHEN host_user_id NOT IN (SELECT user_id FROM dim_users) THEN 'no_join_day_row'
                ELSE 'reported' END AS outcome
    FROM listing_predictions
    LEFT JOIN listing_origins AS origin ON origin.listing_id = listing_predictions.listing_id
), outcomes AS (
    SELECT unnest(['no_listing', 'no_host', 'unknown_host', 'no_join_day_row', 'reported'])
        AS outcome
)
SELECT outcome, count(prediction_id) AS prediction_count,
       count(DISTINCT listing_id) AS listing_count, coalesce(sum(host_ltv), 0) AS total_ltv
FROM outcomes LEFT JOIN traced USING (outcome)
GROUP BY outcome
