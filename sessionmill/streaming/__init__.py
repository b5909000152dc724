"""Structured Streaming jobs that update tables incrementally as logs, labels and replies arrive."""
