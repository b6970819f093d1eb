"""Structured Streaming jobs over arriving listing records."""
