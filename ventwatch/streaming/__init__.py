"""Structured Streaming versions of the ingest and monitor jobs."""
