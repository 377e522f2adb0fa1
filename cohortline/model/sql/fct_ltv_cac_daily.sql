-- The daily cohort table.
-- uses: cohorts_at_every_grain
SELECT * EXCLUDE (grain) FROM cohorts_at_every_grain WHERE grain = 'daily'
