"""Incremental runs of the jobs over newly landed files (Structured Streaming)."""
