"""Structured Streaming entry points. Each applies every micro-batch exactly once."""
