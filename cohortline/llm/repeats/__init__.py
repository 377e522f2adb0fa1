"""Substring deduplication: uses suffix sorting to remove passages found in an earlier document."""

from cohortline.llm.repeats.removal import drop_repeated_passages, remove_repeats

__all__ = ["drop_repeated_passages", "remove_repeats"]
