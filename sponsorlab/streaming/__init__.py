"""Structured Streaming jobs over the win-notice spend stream."""
