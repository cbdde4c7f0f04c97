"""Structured Streaming jobs over arriving objects, notifications and uploads."""
