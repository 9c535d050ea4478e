"""Structured Streaming jobs: ingestion, per-day counts and alert feeds over arriving files."""
