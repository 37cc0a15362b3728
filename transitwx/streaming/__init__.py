"""Structured Streaming jobs over the raw status topic."""
