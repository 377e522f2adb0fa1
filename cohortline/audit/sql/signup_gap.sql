-- Claimed against actual signups per day and channel.
-- uses: dim_users
SELECT date, channel, coalesce(claimed, 0)::BIGINT AS reported_signups,
       coalesce(actual, 0) AS actual_signups, reported_signups - actual_signups AS gap
FROM (SELECT date, channel, sum(attributed_signups) AS claimed FROM ad_spend_daily GROUP BY ALL)
FULL JOIN (
    SELECT join_date AS date, acquisition_channel AS channel, count(*) AS actual
    FROM dim_users GROUP BY ALL
) USING (date, channel)
WHERE date NOTNULL AND channel NOTNULL
