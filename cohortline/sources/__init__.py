"""Schemas and Parquet and CSV readers for the five input tables."""
