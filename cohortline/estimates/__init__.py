"""Approximate queries with error bounds, for cases where exact results would shuffle every id."""
