-- One signup row per user with a join date, its channel plainly spelled.
SELECT user_id, join_date, state, status, plain AS acquisition_channel, join_date AS snapshot_date
FROM (
    SELECT *, snapshot_date AS seen,
           lower(regexp_replace(acquisition_channel, '[\t\r\n\p{Zs}]', '', 'g')) AS plain
    FROM users_daily_snapshot
    WHERE join_date NOTNULL
)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY seen IS DISTINCT FROM join_date, seen, join_date, plain, state
) = 1
