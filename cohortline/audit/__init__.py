"""Data quality checks on the inputs, and reconciliation of data the model excludes."""
