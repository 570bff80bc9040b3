"""Structured Streaming ingestion of newly landed raw files."""
