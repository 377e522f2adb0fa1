-- Changes of state and of status per month.
-- uses: user_steps
SELECT date_trunc('month', snapshot_date)::DATE AS change_month, attribute, from_value, to_value,
       count(*) AS change_count, count(DISTINCT user_id) AS user_count
FROM (
    SELECT *, 'state' AS attribute, state_before AS from_value, state AS to_value FROM user_steps
    UNION ALL
    SELECT *, 'status', status_before, status FROM user_steps
)
WHERE NOT is_first AND from_value IS DISTINCT FROM to_value
GROUP BY ALL
