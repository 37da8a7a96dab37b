"""Structured Streaming jobs whose state is stored under stable names."""
