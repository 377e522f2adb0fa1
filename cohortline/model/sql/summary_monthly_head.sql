-- The six earliest months, as text, without listing counts.
-- uses: report_monthly
SELECT * EXCLUDE (listing_count) REPLACE (month_start::VARCHAR AS month_start)
FROM report_monthly
ORDER BY 1
LIMIT 6
