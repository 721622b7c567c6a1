"""Structured Streaming versions of the ingest and balance jobs."""

