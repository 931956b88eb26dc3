"""Structured Streaming jobs that incrementally update stored tables as pages and rows arrive."""
