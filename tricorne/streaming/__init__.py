"""Structured Streaming jobs that store their state in tables and process every batch exactly once."""
