-- The predictions after each id's latest delivered line has replaced its row.
-- uses: stg_predictions
SELECT * FROM listing_predictions ANTI JOIN stg_predictions USING (prediction_id)
UNION ALL
SELECT prediction_id, listing_id, host_ltv, model_version, predicted_at
FROM stg_predictions JOIN csv_landing USING (line_id)
WHERE prediction_id NOTNULL
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY delivery_date DESC, line_id DESC) = 1
