"""Structured Streaming jobs that keep merged tables current as landed rows arrive."""
