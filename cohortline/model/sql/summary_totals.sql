-- Headline totals; the spend is all spend, charged or not.
-- uses: user_values
SELECT count(*) AS total_users, count(*) FILTER (listings > 0) AS total_hosts,
       sum(ltv) AS total_ltv, (SELECT sum(spend_amount) FROM ad_spend_daily) AS total_spend
FROM user_values
