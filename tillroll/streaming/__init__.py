"""Structured Streaming versions of the load and of the marts that follow it."""
