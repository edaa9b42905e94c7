"""Structured Streaming jobs over incoming register lines."""
