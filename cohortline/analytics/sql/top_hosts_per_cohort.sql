-- The ten most valuable hosts of each monthly cohort.
-- uses: user_values
SELECT cohort_month,
       (row_number() OVER (PARTITION BY cohort_month ORDER BY total_ltv DESC, user_id))::INTEGER
           AS host_rank,
       user_id, listings AS listing_count, total_ltv,
       total_ltv::DOUBLE / nullif(sum(total_ltv) OVER (PARTITION BY cohort_month), 0)::DOUBLE
           AS ltv_share
FROM (
    SELECT *, date_trunc('month', join_date)::DATE AS cohort_month, coalesce(ltv, 0) AS total_ltv
    FROM user_values WHERE listings > 0
)
QUALIFY host_rank <= 10
