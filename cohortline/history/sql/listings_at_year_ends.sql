-- The listings as they stood at the end of each year from 2021 to 2025.
-- uses: listing_days
SELECT *
FROM (SELECT make_date(unnest(range(2021, 2026)), 12, 31) AS as_of_date)
JOIN listing_days ON snapshot_date <= as_of_date
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY as_of_date, listing_id)
