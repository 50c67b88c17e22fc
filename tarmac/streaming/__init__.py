"""Structured Streaming jobs for records and requests that keep arriving."""
