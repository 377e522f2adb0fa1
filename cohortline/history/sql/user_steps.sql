-- Each counted user snapshot beside the one before it.
-- uses: user_days
SELECT *, row_number() OVER timeline = 1 AS is_first,
       lag(state) OVER timeline AS state_before, lag(status) OVER timeline AS status_before
FROM user_days
WINDOW timeline AS (PARTITION BY user_id ORDER BY snapshot_date)
