-- Hosts in tenths by falling value.
-- uses: user_values
WITH placed AS (
    SELECT coalesce(ltv, 0) AS value,
           (row_number() OVER (ORDER BY value DESC, user_id) - 1) * 10 // count(*) OVER () + 1
               AS tenth
    FROM user_values WHERE listings > 0
)
SELECT tenth::INTEGER AS decile, count(*) AS host_count,
       min(value) AS min_ltv, max(value) AS max_ltv, sum(value) AS total_ltv,
       (sum(total_ltv) OVER (ORDER BY tenth))::DOUBLE / nullif(sum(total_ltv) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM placed
GROUP BY tenth
