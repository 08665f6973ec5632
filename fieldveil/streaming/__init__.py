"""Structured Streaming versions of the erasure jobs."""
