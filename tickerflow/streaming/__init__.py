"""Structured Streaming jobs: stage-file ingestion, keyed upserts, first-seen bars, monitors."""
