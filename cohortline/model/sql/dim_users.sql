-- Each user's least signup-day row, with unpaid channels null.
SELECT user_id, join_date, paid AS acquisition_channel, state
FROM (
    SELECT *, nullif(nullif(nullif(trim(acquisition_channel), ''), 'referral'), 'organic') AS paid
    FROM users_daily_snapshot
    WHERE snapshot_date = join_date
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY join_date, paid, state) = 1
