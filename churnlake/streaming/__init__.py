"""Structured Streaming versions of request scoring and log monitoring."""
