"""Structured Streaming jobs for ingest, feature maintenance and scoring."""
