"""Structured Streaming jobs that keep outputs current while source rows arrive."""
