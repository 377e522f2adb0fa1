-- One validity interval per change of state or status.
-- uses: user_steps
SELECT user_id, (row_number() OVER timeline)::INTEGER AS version_no, state, status,
       snapshot_date AS valid_from, lead(snapshot_date) OVER timeline AS valid_to
FROM user_steps
WHERE is_first OR state IS DISTINCT FROM state_before OR status IS DISTINCT FROM status_before
WINDOW timeline AS (PARTITION BY user_id ORDER BY snapshot_date)
