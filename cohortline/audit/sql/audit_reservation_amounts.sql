-- Reservations whose amount cannot be checked or is not price times duration.
-- uses: listing_days
SELECT reservation_id,
       CASE WHEN reservations.listing_id IS NULL OR reservation_date IS NULL
                 OR duration_months IS NULL OR amount IS NULL THEN 'incomplete'
            WHEN monthly_price IS NULL THEN 'no_price'
            WHEN amount <> monthly_price::DECIMAL(28, 2) * duration_months THEN 'mismatch'
       END AS finding,
       amount, monthly_price,
       (monthly_price::DECIMAL(28, 2) * duration_months)::DECIMAL(38, 2) AS expected_amount,
       amount - expected_amount AS difference
FROM reservations
ASOF LEFT JOIN listing_days
    ON listing_days.listing_id = reservations.listing_id AND reservation_date >= snapshot_date
WHERE finding NOTNULL
