"""LTV/CAC analyses by channel, time period, host, campaign and booking."""
