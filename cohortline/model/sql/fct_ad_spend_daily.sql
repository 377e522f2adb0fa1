-- Spend and impressions per day and channel.
SELECT date, channel, sum(spend_amount) AS total_spend,
       sum(impressions)::BIGINT AS total_impressions
FROM ad_spend_daily
GROUP BY ALL
