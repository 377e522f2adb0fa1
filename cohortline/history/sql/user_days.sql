-- The one user snapshot that counts per user and day.
SELECT * FROM users_daily_snapshot
WHERE snapshot_date NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, snapshot_date ORDER BY join_date, state, status, acquisition_channel
) = 1
