"""Structured Streaming jobs over the post topic (or file streams of its archive)."""
