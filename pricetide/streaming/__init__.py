"""Structured Streaming jobs that incrementally update tables as prices arrive."""
