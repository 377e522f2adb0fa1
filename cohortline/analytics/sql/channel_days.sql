-- Spend and signups of every paid channel on every day.
-- uses: calendar, dim_users
SELECT paid AS channel, calendar_date,
       (SELECT coalesce(sum(spend_amount), 0)::DOUBLE FROM ad_spend_daily
        WHERE date = calendar_date AND channel = paid) AS spend,
       (SELECT count(*) FROM dim_users
        WHERE join_date = calendar_date AND acquisition_channel = paid) AS signups
FROM (
    SELECT *, unnest(['google_search', 'google_display', 'facebook', 'instagram', 'tiktok']) AS paid
    FROM calendar
)
