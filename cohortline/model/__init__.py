"""The LTV-to-CAC model: staging, one dimension, two facts, the cohort tables and their reports."""
