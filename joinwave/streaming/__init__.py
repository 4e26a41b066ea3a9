"""Structured Streaming jobs that consume change logs."""
