"""Validate, parse, load and merge daily deliveries of raw CSV lines."""
