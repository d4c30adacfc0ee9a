"""Structured Streaming jobs over the shipped crawler log."""
