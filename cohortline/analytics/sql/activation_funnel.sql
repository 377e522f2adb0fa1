-- Who listed after joining, who was then booked, and the median days to each.
-- uses: dim_users, listing_origins
WITH per_user AS (
    SELECT dim_users.user_id, join_date, acquisition_channel,
           min(listed_date) - join_date AS to_list, min(reservation_date) - join_date AS to_booking
    FROM dim_users
    LEFT JOIN listing_origins ON host_user_id = dim_users.user_id AND listed_date >= join_date
    LEFT JOIN reservations
        ON reservations.listing_id = listing_origins.listing_id AND reservation_date >= listed_date
    GROUP BY 1, 2, 3
)
SELECT date_trunc('month', join_date)::DATE AS cohort_month, acquisition_channel,
       count(*) AS user_count, count(to_list) AS listed_users, count(to_booking) AS booked_users,
       median(to_list)::DOUBLE AS median_days_to_list,
       median(to_booking)::DOUBLE AS median_days_to_booking
FROM per_user
GROUP BY 1, 2
