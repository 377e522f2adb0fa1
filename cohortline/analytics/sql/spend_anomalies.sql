-- Campaign days above five times the median of at least five of the 14 days before.
-- uses: campaign_days
SELECT campaign_id, today.date, today.spend,
       median(earlier.spend::DECIMAL(30, 3))::DOUBLE AS baseline, count(*)::INTEGER AS baseline_days
FROM campaign_days AS today JOIN campaign_days AS earlier USING (campaign_id)
WHERE today.date - earlier.date BETWEEN 1 AND 14 AND earlier.spend NOTNULL
GROUP BY 1, 2, 3
HAVING baseline_days >= 5 AND baseline > 0
   AND today.spend > 5 * median(earlier.spend::DECIMAL(30, 3))
