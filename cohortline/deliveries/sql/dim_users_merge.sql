-- The user dimension rebuilt over all snapshots, compared with the one before the deliveries.
-- uses: merged_users, dim_users
WITH users_daily_snapshot AS (FROM merged_users)
SELECT rebuilt.*,
       CASE WHEN earlier.user_id IS NULL THEN 'inserted'
            WHEN rebuilt IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM {{dim_users}} AS rebuilt
LEFT JOIN dim_users AS earlier ON earlier.user_id = rebuilt.user_id
