-- Changes between a listing's successive predictions, per pair of model versions.
WITH successive AS (
    SELECT lag(model_version) OVER timeline AS from_version, model_version AS to_version,
           host_ltv - lag(host_ltv) OVER timeline AS change
    FROM listing_predictions
    WHERE listing_id NOTNULL AND host_ltv NOTNULL AND predicted_at NOTNULL
    WINDOW timeline AS (PARTITION BY listing_id ORDER BY predicted_at, prediction_id)
)
SELECT from_version, to_version, count(*) AS revisions,
       count(*) FILTER (change > 0) AS raised, count(*) FILTER (change < 0) AS lowered,
       sum(change) AS net_change, sum(abs(change)) AS absolute_change
FROM successive
WHERE change NOTNULL
GROUP BY ALL
