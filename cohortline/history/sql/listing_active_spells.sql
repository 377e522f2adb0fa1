-- Runs of active snapshots, each identified by the inactive snapshot that ends it.
-- uses: listing_days
WITH ended AS (
    SELECT *,
           min(snapshot_date) FILTER (status IS DISTINCT FROM 'active')
               OVER (PARTITION BY listing_id ORDER BY snapshot_date DESC) AS end_date
    FROM listing_days
    WHERE snapshot_date <= DATE '2026-05-25'
), spells AS (
    SELECT listing_id, end_date, min(snapshot_date) AS start_date
    FROM ended
    WHERE status = 'active'
    GROUP BY ALL
)
SELECT listing_id, (row_number() OVER timeline)::INTEGER AS spell_no, start_date, end_date,
       (coalesce(end_date, DATE '2026-05-26') - start_date)::INTEGER AS active_days,
       (start_date - lag(end_date) OVER timeline)::INTEGER AS pause_days
FROM spells
WINDOW timeline AS (PARTITION BY listing_id ORDER BY start_date)
