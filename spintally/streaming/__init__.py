"""Structured Streaming jobs that incrementally update tables as plays arrive."""
