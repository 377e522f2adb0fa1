-- The monthly table rebuilt at every quarter end, from the rows known by then.
-- uses: calendar
WITH closings AS (
    SELECT calendar_date AS as_of_date FROM calendar
    WHERE calendar_date = last_day(calendar_date) AND month(calendar_date) IN (3, 6, 9, 12)
), users AS (
    SELECT as_of_date, user_id, join_date,
           nullif(nullif(nullif(trim(acquisition_channel), ''), 'referral'), 'organic') AS paid
    FROM closings JOIN users_daily_snapshot ON snapshot_date <= as_of_date
    WHERE snapshot_date = join_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, user_id ORDER BY join_date, paid) = 1
), listings AS (
    SELECT as_of_date, listing_id, host_user_id AS user_id
    FROM closings JOIN listings_daily_snapshot ON snapshot_date <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, listing_id ORDER BY snapshot_date, host_user_id
    ) = 1
), valued AS (
    SELECT listings.*, host_ltv FROM listings JOIN listing_predictions USING (listing_id)
    WHERE predicted_at::DATE <= as_of_date
), ledger AS (
    SELECT as_of_date, join_date, user_id, listing_id, host_ltv, NULL AS cost
    FROM users LEFT JOIN valued USING (as_of_date, user_id)
    UNION ALL
    SELECT as_of_date, date, NULL, NULL, NULL, spend_amount
    FROM closings JOIN ad_spend_daily ON date <= as_of_date
    WHERE EXISTS (
        FROM users
        WHERE users.as_of_date = closings.as_of_date AND join_date = date AND paid = channel
    )
)
SELECT as_of_date, date_trunc('month', join_date)::DATE AS cohort_period,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (listing_id NOTNULL) AS host_count,
       count(DISTINCT listing_id) AS listing_count,
       coalesce(sum(host_ltv), 0) AS total_ltv, coalesce(sum(cost), 0) AS total_cac,
       total_ltv::DOUBLE / nullif(total_cac, 0)::DOUBLE AS ltv_cac_ratio
FROM ledger
GROUP BY 1, 2
