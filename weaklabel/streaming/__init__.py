"""Structured Streaming jobs over the comment dump."""
