-- Spend per campaign and day; null if no row of that day has an amount.
SELECT campaign_id, date, sum(spend_amount) AS spend
FROM ad_spend_daily
WHERE campaign_id NOTNULL AND date NOTNULL
GROUP BY ALL
