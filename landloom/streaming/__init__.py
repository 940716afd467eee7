"""Structured Streaming jobs for incoming plots."""
