"""Structured Streaming versions of the ingest, merge and scoring jobs."""
