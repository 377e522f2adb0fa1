-- Each campaign's run, cost, reach and claims.
-- uses: judged_spend
WITH numbered AS (
    SELECT *, date - (dense_rank() OVER (PARTITION BY campaign_id ORDER BY date))::INTEGER AS flight
    FROM judged_spend WHERE campaign_id NOTNULL
)
SELECT campaign_id,
       any_value(campaign_name ORDER BY date DESC NULLS LAST, campaign_name) AS campaign_name,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date)::INTEGER AS active_days, count(DISTINCT flight)::INTEGER AS flights,
       coalesce(sum(spend_amount), 0) AS total_spend,
       coalesce(sum(spend_amount) FILTER (charged), 0) AS charged_spend,
       coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(attributed_signups), 0)::BIGINT AS reported_signups,
       if(sum(impressions) > 0, 1000 * total_spend::DOUBLE / sum(impressions), NULL)
           AS cost_per_thousand,
       if(reported_signups > 0, total_spend::DOUBLE / reported_signups, NULL) AS cost_per_signup
FROM numbered
GROUP BY campaign_id
