-- Spend per month and channel, charged and not.
-- uses: judged_spend
SELECT date_trunc('month', date)::DATE AS spend_month, channel,
       coalesce(sum(spend_amount) FILTER (charged), 0) AS attributed_spend,
       coalesce(sum(spend_amount) FILTER (NOT charged), 0) AS unattributed_spend,
       coalesce(sum(spend_amount), 0) AS total_spend
FROM judged_spend
GROUP BY ALL
