-- The rules that each user's and listing's history breaks.
WITH history(entity, entity_id, day, start, fixed) AS (
    SELECT 'user', user_id, snapshot_date, join_date, acquisition_channel FROM users_daily_snapshot
    UNION ALL
    SELECT 'listing', listing_id, snapshot_date, listed_date, NULL FROM listings_daily_snapshot
)
SELECT entity, entity_id, 'no_opening_row' AS broken_rule
FROM history GROUP BY 1, 2 HAVING bool_or(day = start) IS NOT TRUE
UNION ALL
SELECT entity, entity_id, 'no_closing_row'
FROM history GROUP BY 1, 2 HAVING bool_or(day = DATE '2026-05-25') IS NOT TRUE
UNION ALL
SELECT DISTINCT entity, entity_id, 'before_start' FROM history WHERE day < start
UNION ALL
SELECT entity, entity_id, 'immutable_changed'
FROM (SELECT DISTINCT entity, entity_id, start, fixed FROM history)
GROUP BY 1, 2 HAVING count(*) > 1
