-- The correlation of spend with the signups 0 to 14 days later.
-- uses: channel_days
SELECT channel, (later.calendar_date - today.calendar_date)::INTEGER AS lag_days,
       count(*)::INTEGER AS day_pairs,
       CASE WHEN count(DISTINCT today.spend) > 1 AND count(DISTINCT later.signups) > 1
            THEN corr(today.spend, later.signups) END AS correlation
FROM channel_days AS today JOIN channel_days AS later USING (channel)
WHERE later.calendar_date BETWEEN today.calendar_date AND today.calendar_date + 14
GROUP BY 1, 2
