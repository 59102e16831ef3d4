"""Structured Streaming jobs over response files as they land."""
