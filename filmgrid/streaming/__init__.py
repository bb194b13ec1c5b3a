"""Streaming jobs over arriving model answers."""
