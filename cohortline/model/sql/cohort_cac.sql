-- The spend charged to each period that has a paid signup.
-- uses: cohort_ledger, grains
SELECT grain, date_trunc(unit, join_date)::DATE AS cohort_period,
       coalesce(sum(cost), 0) AS total_cac
FROM cohort_ledger, grains
WHERE acquisition_channel NOTNULL
GROUP BY 1, 2
