"""Structured Streaming jobs that update tables as records arrive."""
