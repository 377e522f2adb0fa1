-- Listings without exactly one valued prediction from their listing day.
-- uses: listing_origins
SELECT listing_id, listed_date, count(prediction_id) AS prediction_count,
       CASE WHEN prediction_count = 0 THEN 'none'
            WHEN prediction_count > 1 THEN 'several'
            WHEN any_value(host_ltv) IS NULL THEN 'no_value'
            WHEN bool_or(predicted_at::DATE = listed_date) IS NOT TRUE THEN 'wrong_day'
       END AS finding
FROM listing_origins LEFT JOIN listing_predictions USING (listing_id)
GROUP BY listing_id, listed_date
HAVING finding NOTNULL
