"""Incremental ingest of newly landed raw CSV files with Structured Streaming."""
