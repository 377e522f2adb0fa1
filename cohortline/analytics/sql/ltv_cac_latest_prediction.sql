-- The monthly table rebuilt over latest predictions only, beside the standard one.
-- uses: pick_prediction, fct_ltv_cac_monthly
WITH listing_predictions AS (FROM pick_prediction WHERE pick = 'latest')
SELECT rebuilt.*, standard.total_ltv - rebuilt.total_ltv AS surplus_ltv
FROM {{fct_ltv_cac_monthly}} AS rebuilt JOIN fct_ltv_cac_monthly AS standard USING (cohort_period)
