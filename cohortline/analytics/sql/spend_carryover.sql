-- Each campaign day's stock: all spend up to it, decayed by 0.7 per day.
-- uses: campaign_days
SELECT campaign_id, today.date, greatest(today.spend, 0) AS spend,
       sum(greatest(earlier.spend, 0)::DOUBLE * pow(0.7, today.date - earlier.date)) AS ad_stock
FROM campaign_days AS today JOIN campaign_days AS earlier USING (campaign_id)
WHERE earlier.date <= today.date
GROUP BY 1, 2, 3
