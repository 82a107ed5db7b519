"""Structured Streaming versions of the catalog jobs."""
