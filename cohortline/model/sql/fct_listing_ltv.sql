-- Every prediction of a known listing, with that listing's origin.
-- uses: listing_origins
SELECT listing_origins.*, host_ltv, model_version
FROM listing_predictions JOIN listing_origins USING (listing_id)
