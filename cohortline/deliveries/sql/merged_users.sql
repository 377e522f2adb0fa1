-- The user snapshots with the delivered ones appended.
-- uses: stg_users
SELECT * FROM users_daily_snapshot
UNION ALL
SELECT * EXCLUDE (line_id) FROM stg_users WHERE user_id NOTNULL
