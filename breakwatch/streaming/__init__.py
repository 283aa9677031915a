"""Structured Streaming jobs that keep card tables and counts current as rows arrive."""
