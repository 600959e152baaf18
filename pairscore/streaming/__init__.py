"""Structured Streaming jobs over the query feed."""
