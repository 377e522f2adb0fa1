"""Storage layer: Parquet tables, upserted tables, CSV exports and temporary storage."""
