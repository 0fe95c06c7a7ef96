"""Structured Streaming versions of the pipeline stages."""
