"""Structured Streaming jobs: the mirror itself, and the consumers and monitors of its streams."""
