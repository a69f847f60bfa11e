"""Structured Streaming jobs that keep the marts current from the raw sources."""
