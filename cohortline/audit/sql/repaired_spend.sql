-- Spend rows without repeats, their channel plainly spelled.
SELECT DISTINCT * REPLACE (lower(regexp_replace(channel, '[\t\r\n\p{Zs}]', '', 'g')) AS channel)
FROM ad_spend_daily
