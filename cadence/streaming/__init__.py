"""Structured Streaming jobs over continuously arriving catalogue records."""
