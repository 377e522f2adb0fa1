-- The cohort tables, numbered in period order.
-- uses: cohorts_at_every_grain
SELECT grain, row_number() OVER (PARTITION BY grain ORDER BY cohort_period) AS line_no,
       * EXCLUDE (grain)
FROM cohorts_at_every_grain
