-- Each listing's first and latest prediction.
SELECT listing_id, 'first' AS pick, prediction_id, host_ltv, model_version, predicted_at
FROM listing_predictions
WHERE listing_id NOTNULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY predicted_at, prediction_id) = 1
UNION ALL
SELECT listing_id, 'latest', prediction_id, host_ltv, model_version, predicted_at
FROM listing_predictions
WHERE listing_id NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY listing_id ORDER BY predicted_at DESC NULLS LAST, prediction_id DESC
) = 1
