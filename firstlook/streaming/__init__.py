"""Structured Streaming jobs that incrementally update result tables."""
