-- Kaplan-Meier curves of the time to first churn, per channel.
-- uses: dim_users
WITH lives AS (
    SELECT acquisition_channel AS channel, join_date,
           (SELECT min(snapshot_date) FROM users_daily_snapshot AS seen
            WHERE seen.user_id = dim_users.user_id AND status = 'churned'
              AND snapshot_date BETWEEN dim_users.join_date AND DATE '2026-05-25') AS churn_date
    FROM dim_users
    WHERE join_date <= DATE '2026-05-25'
), events AS (
    SELECT channel AS acquisition_channel, (churn_date - join_date)::INTEGER AS tenure_days,
           count(*) AS churned
    FROM lives WHERE churn_date NOTNULL GROUP BY 1, 2
), risks AS (
    SELECT acquisition_channel, tenure_days,
           (SELECT count(*) FROM lives
            WHERE channel IS NOT DISTINCT FROM acquisition_channel
              AND coalesce(churn_date, DATE '2026-05-25') - join_date >= tenure_days) AS at_risk,
           churned
    FROM events
)
SELECT *,
       product(1 - churned / at_risk) OVER (PARTITION BY acquisition_channel ORDER BY tenure_days)
           AS survival
FROM risks
