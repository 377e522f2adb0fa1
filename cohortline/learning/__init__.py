"""Models for spend response, forecasting, budget allocation, user scoring and host segmentation."""
