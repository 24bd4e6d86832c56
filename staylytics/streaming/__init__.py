"""Structured Streaming jobs over the desk event and request feeds."""
