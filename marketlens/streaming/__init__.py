"""Structured Streaming jobs: incremental ingest of landed search pages and
incremental scoring of stored posts, both exactly once across restarts."""
