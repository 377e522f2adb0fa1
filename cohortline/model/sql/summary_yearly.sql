-- The yearly report without listing counts.
-- uses: report_yearly
SELECT * EXCLUDE (listing_count) FROM report_yearly ORDER BY 1
