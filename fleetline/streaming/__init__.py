"""Structured Streaming jobs over landed lines."""
