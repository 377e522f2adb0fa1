-- Every user's status looked up at the end of every month of their cohort's life.
-- uses: dim_users, user_days
WITH ages AS (
    SELECT user_id, date_trunc('month', join_date)::DATE AS cohort_month,
           unnest(range(date_diff('month', join_date, DATE '2026-06-01')))::INTEGER AS age_months
    FROM dim_users
), observations AS (
    SELECT *, least(last_day(cohort_month + to_months(age_months)), DATE '2026-05-25') AS observed
    FROM ages
)
SELECT cohort_month, age_months, count(*) AS user_count,
       count(*) FILTER (status = 'active') AS active_users,
       count(*) FILTER (status = 'paused') AS paused_users,
       count(*) FILTER (status = 'churned') AS churned_users,
       count(*) FILTER ((status IN ('active', 'paused', 'churned')) IS NOT TRUE) AS other_users,
       active_users / user_count AS retention
FROM observations
ASOF LEFT JOIN user_days ON user_days.user_id = observations.user_id AND observed >= snapshot_date
GROUP BY 1, 2
