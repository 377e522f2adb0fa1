-- One entry per user and per charged spend row, each under its signup day and channel.
-- uses: user_values, judged_spend
SELECT join_date, acquisition_channel, user_id, listings, ltv, NULL AS cost FROM user_values
UNION ALL
SELECT date, channel, NULL, 0, NULL, spend_amount FROM judged_spend WHERE charged
