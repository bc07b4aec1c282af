"""Readers and writers for input tables, raw feeds, installation files and maintained tables."""
