-- First predictions against bookings, per model version and year.
-- uses: pick_prediction
WITH listings AS (
    SELECT listing_id, model_version, year(predicted_at)::INTEGER AS predicted_year, host_ltv,
           count(reservation_id) AS bookings, coalesce(sum(amount), 0) AS booked
    FROM pick_prediction LEFT JOIN reservations USING (listing_id)
    WHERE pick = 'first' AND host_ltv NOTNULL
    GROUP BY ALL
)
SELECT model_version, predicted_year, count(*) AS listing_count,
       count(*) FILTER (bookings = 0) AS unbooked_listings,
       count(*) FILTER (booked > host_ltv) AS exceeded_listings,
       sum(host_ltv) AS predicted_ltv, sum(booked) AS booked_amount,
       CASE WHEN count(DISTINCT host_ltv) > 1 AND count(DISTINCT booked) > 1
            THEN corr(host_ltv, booked) END AS correlation
FROM listings
GROUP BY 1, 2
