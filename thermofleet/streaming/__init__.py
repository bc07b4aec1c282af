"""Structured Streaming jobs. Batch boundaries and restarts do not change their results."""
