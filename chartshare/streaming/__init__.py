"""Structured Streaming jobs over the daily fact feed."""
