"""User and listing history, reconstructed from sparse snapshots."""
