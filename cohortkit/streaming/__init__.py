"""Structured Streaming jobs: the restartable order-feed ingest."""
