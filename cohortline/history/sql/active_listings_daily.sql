-- Supply per day, from every listing's snapshot on every day.
-- uses: listing_days, calendar
SELECT calendar_date, count(listing_id) AS known_listings,
       count(*) FILTER (status = 'active') AS active_listings,
       count(DISTINCT host_user_id) FILTER (status = 'active') AS active_hosts,
       coalesce(sum(monthly_price) FILTER (status = 'active'), 0) AS active_price
FROM calendar
LEFT JOIN (
    SELECT *,
           lead(snapshot_date, 1, DATE '9999-12-31')
               OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS replaced
    FROM listing_days
) ON snapshot_date <= calendar_date AND calendar_date < replaced
GROUP BY calendar_date
