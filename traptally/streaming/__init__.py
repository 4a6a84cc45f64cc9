"""Structured Streaming jobs over an arriving classification export."""
