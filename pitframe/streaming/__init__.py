"""Structured Streaming versions of bar ingest and failure-streak state."""
