"""Structured Streaming ingestion of feed files and of snapshot rows."""
