-- Every day of the reporting window.
SELECT unnest(generate_series(DATE '2021-05-25', DATE '2026-05-25', INTERVAL 1 DAY))::DATE
    AS calendar_date
