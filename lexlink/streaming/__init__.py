"""Incremental versions of the count jobs over arriving rows (Structured Streaming)."""
