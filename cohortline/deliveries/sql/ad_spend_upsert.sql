-- The spend table after each key's latest delivered line has replaced that key's rows.
-- uses: stg_ad_spend
WITH winners AS (
    SELECT date, campaign_id, channel, spend_amount, impressions, attributed_signups, line_id
    FROM stg_ad_spend JOIN csv_landing USING (line_id)
    WHERE date NOTNULL AND campaign_id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY date, campaign_id ORDER BY delivery_date DESC, line_id DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * EXCLUDE (campaign_name), NULL
FROM ad_spend_daily ANTI JOIN winners USING (date, campaign_id)
