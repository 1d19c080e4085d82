"""Structured Streaming versions of the counting, filtering, loading and feed jobs."""
