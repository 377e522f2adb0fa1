-- Occupancy per listing, from every single reserved day.
WITH days AS (
    SELECT listing_id, reservation_date,
           unnest(range(
               reservation_date, reservation_date + to_months(duration_months), INTERVAL 1 DAY
           ))::DATE AS day
    FROM reservations
    WHERE listing_id NOTNULL AND reservation_date NOTNULL AND duration_months BETWEEN 1 AND 120
), covered AS (
    SELECT listing_id, day, count(*) AS depth, count(*) FILTER (day = reservation_date) AS starts
    FROM days GROUP BY ALL
)
SELECT listing_id, sum(starts)::BIGINT AS reservation_count, count(*)::INTEGER AS occupied_days,
       (count(*) FILTER (depth > 1))::INTEGER AS overlap_days, max(depth) AS peak_concurrent,
       arg_min(day, (-depth, day)) AS peak_date
FROM covered
GROUP BY listing_id
