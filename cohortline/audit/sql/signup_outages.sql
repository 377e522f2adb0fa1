-- Runs of consecutive days without a signup, and the spend on those days.
-- uses: dim_users
WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT join_date AS day FROM dim_users UNION ALL SELECT date FROM ad_spend_daily)
), quiet AS (
    SELECT calendar_date,
           calendar_date - (row_number() OVER (ORDER BY calendar_date))::INTEGER AS run
    FROM calendar ANTI JOIN dim_users ON join_date = calendar_date
)
SELECT min(calendar_date) AS first_day, max(calendar_date) AS last_day,
       count(DISTINCT calendar_date) AS day_count, coalesce(sum(spend_amount), 0) AS stranded_spend
FROM quiet LEFT JOIN ad_spend_daily ON date = calendar_date
GROUP BY run
