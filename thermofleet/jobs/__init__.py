"""Idempotent batch jobs that keep a deployment's tables up to date."""
