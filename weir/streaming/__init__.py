"""Restartable Structured Streaming queries of the ingest pipeline."""
