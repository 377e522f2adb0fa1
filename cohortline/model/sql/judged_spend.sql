-- Every spend row, with whether anyone signed up on its day and channel.
-- uses: dim_users
SELECT *,
       EXISTS (FROM dim_users WHERE join_date = date AND acquisition_channel = channel) AS charged
FROM ad_spend_daily
