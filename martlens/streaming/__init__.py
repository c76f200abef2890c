"""Structured Streaming jobs that keep daily and per-group results current as rows arrive."""
