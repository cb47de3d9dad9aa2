"""Structured Streaming versions of the extract, ingest and counting jobs."""
