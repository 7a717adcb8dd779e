"""Structured Streaming jobs that keep tables up to date as raw rows arrive."""
