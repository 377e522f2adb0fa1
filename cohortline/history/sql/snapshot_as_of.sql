-- The users as they stood at the end of 2024.
-- uses: user_days
SELECT * FROM user_days
WHERE snapshot_date <= DATE '2024-12-31'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY user_id)
