"""Structured Streaming jobs that keep tables and saved searches current as release rows arrive."""
