"""Structured Streaming jobs that keep silver and monitors current as records arrive."""
