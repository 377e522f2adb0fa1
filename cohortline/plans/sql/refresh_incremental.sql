-- The daily cohort table of a full rebuild over the inputs and all deliveries.
-- uses: cohorts_after_deliveries
SELECT * EXCLUDE (grain) FROM cohorts_after_deliveries WHERE grain = 'daily'
