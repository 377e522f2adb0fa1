-- Each monthly cohort's value so far, grown as older cohorts did from each age to the next.
-- uses: cohort_payback_curve
WITH factors AS (
    SELECT younger.age_months AS age,
           CASE WHEN sum(older.cumulative_ltv) > 0 AND sum(younger.cumulative_ltv) > 0
                THEN sum(older.cumulative_ltv)::DOUBLE / sum(younger.cumulative_ltv)::DOUBLE
           END AS factor
    FROM cohort_payback_curve AS younger
    JOIN cohort_payback_curve AS older
      ON older.cohort_month = younger.cohort_month AND older.age_months = younger.age_months + 1
    GROUP BY age
), latest AS (
    FROM cohort_payback_curve
    QUALIFY age_months = max(age_months) OVER (PARTITION BY cohort_month)
)
SELECT cohort_month, age_months, cumulative_ltv AS observed_ltv, total_cac,
       coalesce(product(factor), 1) AS growth, cumulative_ltv::DOUBLE * growth AS projected_ltv,
       projected_ltv / nullif(total_cac, 0)::DOUBLE AS projected_ratio
FROM latest LEFT JOIN factors ON age >= age_months
GROUP BY cohort_month, age_months, cumulative_ltv, total_cac
