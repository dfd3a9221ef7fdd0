"""Structured Streaming jobs that incrementally update lakehouse tables."""
