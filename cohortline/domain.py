"""The marketplace's documented channels, statuses and reporting window."""

from datetime import date

# Acquisition channels, as they are spelled in the inputs.
PAID_CHANNELS = ("google_search", "google_display", "facebook", "instagram", "tiktok")
UNPAID_CHANNELS = ("referral", "organic")

# Statuses, as they are spelled in the inputs.
USER_STATUSES = ("active", "paused", "churned")
LISTING_STATUSES = ("active", "inactive")

# The default reporting window. Every job that needs one also takes it as an argument.
FIRST_DAY = date(2021, 5, 25)
LAST_DAY = date(2026, 5, 25)
